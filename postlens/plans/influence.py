"""Influence modelling: predict a post's reach from its author's size.

Original posts (not reposts) get ``retweets_norm`` and ``favorite_norm``,
their repost and favourite counts min-max scaled over all originals;
influence is their sum and a post is influential when ``retweets_norm``
exceeds 0.0001.  Five author-size features feed Spark ML trees, trained on
a split that depends only on the post id, so it is reproducible whatever
the partitioning.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import ordering
from postlens.session import job_dir
from postlens.sources.tables import read_table

FEATURES = ["followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count"]
INFLUENTIAL_ABOVE = 0.0001
SEED = 42
REGRESSION_TEST_SHARE = 0.33
CLASSIFICATION_TEST_SHARE = 0.25
SPLIT_BUCKETS = 1_000_000
FOREST_TREES = 100
FOREST_DEPTH = 4
TREE_DEPTH = 3
MIN_LEAF_ROWS = 20
# Parts of the training rows that are left out in turn to choose a tree's depth.
FOLDS = 3
POST_FIELDS = ["id", "created_at", "full_text", "retweet_count", "favorite_count", "lang", "retweeted_status",
               "is_quote_status"]


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's fields beside its author's, clashing names prefixed with ``user_``."""
    raw = read_table(spark, tables_dir, "raw_posts")
    u = "user."
    return raw.select(
        *POST_FIELDS,
        F.col(u + "id").alias("user_id"), F.col(u + "created_at").alias("user_created_at"),
        F.col(u + "lang").alias("user_lang"), F.col(u + "screen_name").alias("screen_name"),
        F.col(u + "location").alias("location"), *[F.col(u + c).alias(c) for c in FEATURES],
        F.col(u + "verified").alias("verified"), F.col(u + "description").alias("description"),
        F.col(u + "name").alias("name"),
    )


def originals(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("retweeted_status").isNull())


def normalised(frame: DataFrame) -> DataFrame:
    """Add ``retweets_norm`` and ``favorite_norm`` scaled over the given rows.

    The four bounds are one aggregate row read on the driver and applied as
    literals; a constant column gives NULL, never 0.5.
    """
    b = frame.agg(F.min("retweet_count").alias("rlo"), F.max("retweet_count").alias("rhi"),
                  F.min("favorite_count").alias("flo"), F.max("favorite_count").alias("fhi")).first()

    def scale(c: str, lo, hi):
        if lo is None or hi is None or hi == lo:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(lo)) / F.lit(float(hi - lo))

    return frame.withColumn("retweets_norm", scale("retweet_count", b["rlo"], b["rhi"])).withColumn(
        "favorite_norm", scale("favorite_count", b["flo"], b["fhi"]))


def scored(frame: DataFrame) -> DataFrame:
    """Normalised originals with ``influence`` and ``label``."""
    n = normalised(originals(frame))
    return n.withColumn("influence", F.col("retweets_norm") + F.col("favorite_norm")).withColumn(
        "label", F.when(F.col("retweets_norm") > INFLUENTIAL_ABOVE, 1).otherwise(0))


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = normalised(originals(model_frame(spark, tables_dir)))
    return n.select("id", "retweet_count", "favorite_count", "retweets_norm", "favorite_norm")


def influence_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored(model_frame(spark, tables_dir)).select("id", "influence")


def influence_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored(model_frame(spark, tables_dir)).select("id", F.col("label").cast("int"))


def features(frame: DataFrame) -> DataFrame:
    """``id, features, influence, label`` of originals with all five features."""
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    s = scored(frame).where(complete)
    return s.select("id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
                    "influence", F.col("label").cast("int"))


def influence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(model_frame(spark, tables_dir))


def split_column(share: float, seed: int = SEED):
    """'test' for a ``share`` of ids, chosen by a seeded hash of the id alone."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(SPLIT_BUCKETS)) / float(SPLIT_BUCKETS)
    return F.when(u < share, "test").otherwise("train")


def with_split(rows: DataFrame, share: float) -> DataFrame:
    return rows.withColumn("split", split_column(share))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = influence_features(spark, tables_dir).select("id")
    reg = rows.select("id", F.lit("regression").alias("task"), split_column(REGRESSION_TEST_SHARE).alias("split"))
    cls = rows.select("id", F.lit("classification").alias("task"), split_column(CLASSIFICATION_TEST_SHARE).alias("split"))
    return reg.unionByName(cls)


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fv", array_to_vector("features"))


def fit_regressions(rows: DataFrame, models_dir: str | None = None, models: tuple[str, ...] = ("forest", "tree")) -> dict[str, DataFrame]:
    """Fit the named models on 'train' rows; predictions for 'test' rows."""
    data = _vectors(with_split(rows, REGRESSION_TEST_SHARE))
    train = data.where(F.col("split") == "train").persist()
    test = data.where(F.col("split") == "test")
    estimators = {
        "forest": RandomForestRegressor(featuresCol="fv", labelCol="influence", numTrees=FOREST_TREES,
                                        featureSubsetStrategy="all", maxDepth=FOREST_DEPTH,
                                        minInstancesPerNode=MIN_LEAF_ROWS, seed=SEED),
        "tree": DecisionTreeRegressor(featuresCol="fv", labelCol="influence", maxDepth=TREE_DEPTH,
                                      minInstancesPerNode=MIN_LEAF_ROWS, seed=SEED),
    }
    out = {}
    for name in models:
        model = estimators[name].fit(train)
        if models_dir:
            model.write().overwrite().save(f"{models_dir}/{name}")
        out[name] = model.transform(test).select("id", "influence", "prediction")
    train.unpersist()
    return out


def forest_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_regressions(influence_features(spark, tables_dir), models=("forest",))["forest"]


def tree_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_regressions(influence_features(spark, tables_dir), models=("tree",))["tree"]


def regression_metrics_of(preds: dict[str, DataFrame], label: str = "influence") -> DataFrame:
    """``model, n, r2, rmse`` for each prediction table, against ``label``."""
    parts = []
    for name, p in preds.items():
        sse = F.sum((F.col("prediction") - F.col(label)) ** 2)
        sst = F.sum((F.col(label) - F.col("_mean")) ** 2)
        mean = p.agg(F.avg(label).alias("m")).first()["m"]
        agg = p.withColumn("_mean", F.lit(mean)).agg(
            F.count(F.lit(1)).alias("n"), sse.alias("_sse"), sst.alias("_sst"))
        parts.append(agg.select(F.lit(name).alias("model"), "n",
                                F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                                F.sqrt(F.col("_sse") / F.col("n")).alias("rmse")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression_metrics_of(fit_regressions(influence_features(spark, tables_dir)))


def _best_depth(tree: DecisionTreeClassifier, train: DataFrame):
    """The tree of the depth that classifies left-out training rows best; depth 0 always answers with the majority."""
    folded = train.withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int"))
    if folded.select("fold").distinct().count() < FOLDS:
        return tree.setMaxDepth(0).fit(train)
    depths = ParamGridBuilder().addGrid(tree.maxDepth, [0, TREE_DEPTH]).build()
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    search = CrossValidator(estimator=tree, estimatorParamMaps=depths, evaluator=accuracy, numFolds=FOLDS, foldCol="fold", parallelism=4)
    return search.fit(folded).bestModel


def fit_classifier(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """Gini tree on 'train' rows; ``id, label, prediction, probability`` of 'test' rows."""
    data = _vectors(with_split(rows, CLASSIFICATION_TEST_SHARE))
    train = data.where(F.col("split") == "train").persist()
    test = data.where(F.col("split") == "test")
    tree = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="gini", minInstancesPerNode=MIN_LEAF_ROWS, seed=SEED)
    model = _best_depth(tree, train)
    if model_path:
        model.write().overwrite().save(model_path)
    pred = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    train.unpersist()
    return pred.select("id", "label", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_classifier(influence_features(spark, tables_dir))


def confusion_of(pred: DataFrame) -> DataFrame:
    lab, p = F.col("label"), F.col("prediction")
    agg = pred.agg(F.count_if((lab == 0) & (p == 0)).alias("tn"), F.count_if((lab == 0) & (p == 1)).alias("fp"),
                   F.count_if((lab == 1) & (p == 0)).alias("fn"), F.count_if((lab == 1) & (p == 1)).alias("tp"))
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return agg.withColumn("accuracy", F.when(total > 0, (F.col("tn") + F.col("tp")) / total))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_of(tree_classifier(spark, tables_dir))


def roc_of(pred: DataFrame) -> DataFrame:
    """ROC points by descending distinct probability, starting at (0, 0).

    Rows are first reduced to one per distinct probability; running sums
    and positions over that table use range-partitioned prefix sums, so no
    step sorts the scores in a single task.
    """
    per = pred.groupBy(F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("_p"), F.count_if(F.col("label") == 0).alias("_n"))
    totals = pred.agg(F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N")).first()
    order = [F.desc("threshold")]
    cum = ordering.running_sums(per.where(F.col("threshold").isNotNull()), order, ["_p", "_n"])
    numbered = ordering.number_within(cum, None, order, "ord")
    big_p, big_n = totals["P"], totals["N"]

    def rate(c: str, d):
        return (F.col(c) / F.lit(float(d))) if d else F.lit(None).cast("double")

    points = numbered.select(F.col("ord").cast("int"), "threshold", rate("cum__n", big_n).alias("fpr"),
                             rate("cum__p", big_p).alias("tpr"))
    origin = pred.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], "ord int, threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_of(tree_classifier(spark, tables_dir))


def influence_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole regression job: fits, saved models, stored test predictions, metrics."""
    root = job_dir(spark, "influence-regression")
    preds = fit_regressions(influence_features(spark, tables_dir), f"{root}/models")
    stored = {}
    for name, p in preds.items():
        p.write.mode("overwrite").parquet(f"{root}/predictions/{name}")
        stored[name] = spark.read.parquet(f"{root}/predictions/{name}")
    return regression_metrics_of(stored)


def influence_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole classification job: fit, saved model, stored predictions and ROC, confusion row."""
    root = job_dir(spark, "influence-classification")
    pred = fit_classifier(influence_features(spark, tables_dir), f"{root}/model")
    pred.write.mode("overwrite").parquet(f"{root}/predictions")
    stored = spark.read.parquet(f"{root}/predictions")
    roc_of(stored).write.mode("overwrite").parquet(f"{root}/roc")
    return confusion_of(stored)
