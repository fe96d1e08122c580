"""Behavioural user segmentation with Spark ML.

Both models train on the per-user features of
``operators.conversations.user_activity_features``; training and scoring are
distributed Spark ML jobs, and only the fitted centroids or coefficients (a
few numbers per segment) live on the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.session import shared_root

FEATURES = ["f_conv", "f_msgs", "f_api", "f_esc", "f_csat", "f_words"]


def model_features(features: DataFrame) -> DataFrame:
    """Raw model inputs: log volumes, shares, csat (missing read as 3), words (missing as 0)."""
    return features.select(
        "user_id",
        F.log1p("conversations").alias("f_conv"),
        F.log1p("mean_messages").alias("f_msgs"),
        F.col("api_share").alias("f_api"),
        F.col("escalated_share").alias("f_esc"),
        F.coalesce("mean_csat", F.lit(3.0)).alias("f_csat"),
        F.coalesce("mean_user_words", F.lit(0.0)).alias("f_words"),
    )


def standardised(features: DataFrame) -> DataFrame:
    """Each feature centred and divided by its population deviation (constant -> 0)."""
    raw = model_features(features)
    stats = raw.agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES],
    )
    joined = raw.crossJoin(F.broadcast(stats))
    cols = [
        F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(F.lit(0.0)).alias(c)
        for c in FEATURES
    ]
    return joined.select("user_id", *cols)


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Assign every user to one of ``k`` clusters and give the distance to its centroid.

    Lloyd iterations run until no user changes cluster, so every centroid is the
    mean of its members and every user's own centroid is the nearest.  A cluster
    that loses all members starts again at the user farthest from any centroid,
    as long as some user lies off its own.
    """
    shared_root(features.sparkSession)
    z = standardised(features).checkpoint()
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=30, tol=1e-9, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    centers += [[float("inf")] * len(FEATURES)] * (k - len(centers))
    assigned = _assign(z, centers)
    while True:
        means = {r["cluster"]: [float(r[c]) for c in FEATURES]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()}
        lost = [i for i in range(k) if i not in means]
        far = assigned.where("distance > 0").orderBy(F.desc("distance"), "user_id").limit(1).collect() if lost else []
        if far:
            means[lost[0]] = [float(far[0][c]) for c in FEATURES]
        centers = [means.get(i, centers[i]) for i in range(k)]
        after = _assign(z, centers)
        moved = after.select("user_id", F.col("cluster").alias("now")).join(assigned, "user_id").where("now <> cluster")
        if not far and moved.isEmpty():
            return after.select("user_id", F.col("cluster").cast("int"), "distance")
        assigned = after


def _assign(z: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centroid per user (ties to the smaller cluster number) and its distance."""
    dists = [
        F.sqrt(sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, center)))
        for center in centers
    ]
    pairs = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])
    best = F.array_min(pairs)
    return z.select("*", best["i"].alias("cluster"), best["d"].alias("distance"))


def segment_classifier(features: DataFrame, labels: DataFrame, seed: int = 5) -> DataFrame:
    """Train a multinomial logistic regression on labelled users; predict every user.

    Returns ``user_id``, the predicted ``segment``, its ``probability``, the
    analyst ``label`` where one exists, and ``split`` ('train' or 'holdout',
    a repeatable hash split of labelled users) so accuracy can be measured on
    users the model never saw.
    """
    z = standardised(features)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(z)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=False).fit(vec).transform(vec)
    labelled = scaled.join(labels.select("user_id", F.col("segment").alias("label")), "user_id", "left")
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.lit(100))
    labelled = labelled.withColumn(
        "split", F.when(F.col("label").isNull(), None).when(u < 80, "train").otherwise("holdout")
    )
    return _predicted(labelled.filter(F.col("split") == "train"), labelled).select(
        "user_id", "segment", "probability", "label", "split"
    )


def _predicted(train: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``segment`` that a model of ``train`` (``features``, ``label``) gives ``users``, and its ``probability``."""
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc").fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=200, regParam=0.01).fit(
        indexer.transform(train)
    )
    mapping = F.array(*[F.lit(n) for n in indexer.labels])
    return (model.transform(users)
            .withColumn("segment", F.element_at(mapping, F.col("prediction").cast("int") + 1))
            .withColumn("probability", F.array_max(vector_to_array("probability"))))


def held_out_segments(features: DataFrame, labels: DataFrame, folds: int = 5, seed: int = 5) -> DataFrame:
    """Predict every labelled user with a model that saw no label of theirs.

    Users fall into ``folds`` groups by a hash of their id; each group is
    predicted by a model of the others.  A user without features counts as
    average.  Returns ``user_id``, ``label`` and ``segment``, which is null where
    no other group holds a label to learn from.
    """
    shared_root(features.sparkSession)
    users = labels.select("user_id", F.col("segment").alias("label")).join(standardised(features), "user_id", "left")
    users = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(users.fillna(0.0, FEATURES))
    users = users.select("user_id", "label", "features", F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.lit(folds)).alias("fold")).checkpoint()
    sizes = {r["fold"]: r["count"] for r in users.groupBy("fold").count().collect()}
    out = users.limit(0).select("user_id", "label", F.col("label").alias("segment"))
    for fold in sizes:
        asked = users.where(F.col("fold") == fold)
        if sizes[fold] < sum(sizes.values()):
            asked = _predicted(users.where(F.col("fold") != fold), asked)
        else:
            asked = asked.withColumn("segment", F.lit(None).cast("string"))
        out = out.unionByName(asked.select("user_id", "label", "segment"))
    return out


def segment_accuracy(predicted: DataFrame) -> DataFrame:
    """Per true segment: its users, those predicted right, and their share."""
    right = F.count(F.when(F.col("segment") == F.col("label"), 1))
    return predicted.groupBy(F.col("label").alias("segment")).agg(
        F.count(F.lit(1)).alias("users"), right.alias("correct"), (right / F.count(F.lit(1))).alias("accuracy"))
