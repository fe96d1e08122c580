"""Jobs with side effects: catalog, publishing, previews, verification, checks, loads."""
