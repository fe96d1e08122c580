"""Remove repeated passages, found as windows of consecutive lines and sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.store import settle

# Between two sentences of a line, where the first ends in 24 characters without another end: so no
# cut leaves a sliver, and as only these characters decide, a passage is cut alike wherever it stands.
_CUT = "(?<=[.!?…] )(?<=[^.!?…]{24}..)(?=[^ ])"
_PARTS = f"split(l, '{_CUT}', -1)"
_VERSION = "xxhash64(text)"  # tells rows apart that share a doc_id
_LINE = 1 << 32  # a part's number is its line's times this, plus its place in the line


def _solid_parts(text: str) -> str:
    """SQL for the non-blank lines of ``text``, cut into sentences, with their numbers."""
    return (f"filter(flatten(transform(split({text}, '\\n', -1), (l, i) -> transform({_PARTS},"
            f" (s, j) -> struct(i * {_LINE} + j as at, trim(BOTH ' \\t\\r' FROM s) as part)))), x -> x.part <> '')")


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """Every run of ``width`` non-blank parts, or all of a shorter text: (doc_id, version, place of the first, two hashes)."""
    parts = docs.where("doc_id is not null").select("doc_id", F.expr(_VERSION).alias("version"), F.expr(_solid_parts("text"))["part"].alias("parts"))
    starts = F.when(F.size("parts") > 0, F.sequence(F.lit(1), F.greatest(F.size("parts") - width + 1, F.lit(1))))
    run = F.slice("parts", F.col("at"), width)
    # the outer form keeps Spark from cutting every text a second time to filter out empty ones beforehand
    return (parts.select("doc_id", "version", "parts", F.explode_outer(starts).alias("at")).where("at is not null")
            .select("doc_id", "version", "at", F.xxhash64(run).alias("h1"), F.hash(run).alias("h2")))


def drop_repeated_lines(docs: DataFrame, width: int = 3, least_left: float = 0) -> DataFrame:
    """Drop later occurrences of passages of at least ``width`` lines or sentences.

    Lines are cut into sentences (at ``.``, ``!``, ``?`` or ``…`` and a space),
    short ones staying with the next.  These parts compare without surrounding
    blanks, and blank lines don't count.  Of each window of parts that occurs
    more than once, the occurrence in the smallest doc_id (then the first in the
    text) stays; the parts that any other occurrence covers go.  A text of fewer
    than ``width`` parts is one window, so it goes if an earlier text is the same.
    ``docs`` needs ``doc_id`` and ``text`` and comes back with all its columns,
    ``text`` rewritten.

    Null texts stay null, and rows without doc_id stay as they are.  Different
    texts under one doc_id are compared like any others; rows that repeat both
    are treated alike.  A text whose every part is repeated becomes empty.  Rows
    that lose text and keep less than the share ``least_left`` of it go: what is
    left of a near copy are scraps around its edits.
    """
    windows = settle(_windows(docs, width))
    place = F.struct("doc_id", "version", "at")
    repeated = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").select("h1", "h2", "first"))
    later = (windows.join(repeated, ["h1", "h2"])
             .where(place != F.col("first"))
             .groupBy("doc_id", "version").agg(F.collect_set("at").alias("starts"))
             .select(F.col("doc_id").alias("id"), F.col("version").alias("of"), "starts"))
    # an array of one element names a value, so that it is worked out once a row and not once an element
    gone = f"transform(array({_solid_parts('row.text')}.at), at -> array_distinct(flatten(transform(starts, k -> slice(at, k, {width})))))"
    line = f"array_join(filter({_PARTS}, (s, j) -> not array_contains(gone, i * {_LINE} + j)), '')"
    kept = F.expr(f"transform({gone}, gone -> array_join(filter(transform(split(row.text, '\\n', -1), (l, i) ->"
                  f" if(l = '', l, nullif({line}, ''))), l -> l is not null), '\\n'))[0]")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"), F.expr(_VERSION).alias("version"))
    rows = rows.join(later, (F.col("key") == F.col("id")) & (F.col("version") == F.col("of")), "left")
    text = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(kept)
    # exploding an array of one element has each text put together once, although several columns use it
    rows = rows.select("row", "starts", F.explode_outer(F.array(text)).alias("left"))
    if least_left:
        rows = rows.where(F.col("starts").isNull() | (F.length(F.trim("left")) >= F.length("row.text") * least_left))
    return rows.select(*[F.col("left").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
