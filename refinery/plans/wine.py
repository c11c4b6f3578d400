"""Wine quality: training the grade classifier and handling its messages.

Training splits the labelled samples 80/20, fits standardization, a
six-component projection and a random forest on the training side, scores
the held-out side and saves the model as two halves (the preprocessor and
the classifier) so that streams can apply them separately or chained.  The
message jobs publish samples as JSON, and decode, quarantine and audit the
raw and graded topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from refinery.functions.wine import GRADE_NAMES, MEASUREMENT_COLUMNS, grade_name, measurements_json
from refinery.operators import messages as msg
from refinery.operators.features import fit_standardization
from refinery.operators.metrics import classification_metrics
from refinery.operators.models import grade_classifier, load_model, save_model, wine_preprocessor
from refinery.operators.sampling import fold_of, train_test_sides, training_shards
from refinery.sources.tables import read_parquet, streamed_table_path, table_path
from refinery.sources.topics import Topic, envelope, publish, read_topic
from refinery.workspace import join, new_workspace

SAMPLES_TABLE = "wine_samples"
RAW_TOPIC_TABLE = "wine_messages"
GRADED_TOPIC_TABLE = "graded_messages"
RAW_TOPIC = "raw_wine_params"
MODEL_INPUT_TOPIC = "model_input"
RESULT_TOPIC = "wine_quality"

SAMPLES_SCHEMA = StructType(
    [StructField("sample_id", LongType())]
    + [StructField(c, DoubleType()) for c in MEASUREMENT_COLUMNS]
    + [StructField("quality", IntegerType())]
)

SEED = 42
TEST_FRACTION = 0.2
COMPONENTS = 6
PUBLISH_SHARDS = 2
PREPROCESSOR_STAGES = 4
#: Training rows are laid out in one partition per so many, in four at least.
TRAINING_ROWS_PER_TASK = 25_000
#: Labelled samples that the classifier is fitted on at most; every held-out sample is scored.
MAX_TRAINING_ROWS = 200_000


def read_samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, table_path(tables, SAMPLES_TABLE), SAMPLES_SCHEMA)


def complete_measurements(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in MEASUREMENT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def raw_topic(tables: str) -> Topic:
    """The captured raw measurement topic stored as a file topic."""
    return Topic(RAW_TOPIC, path=streamed_table_path(tables, RAW_TOPIC_TABLE))


def graded_topic(tables: str) -> Topic:
    """The captured results topic stored as a file topic."""
    return Topic(RESULT_TOPIC, path=streamed_table_path(tables, GRADED_TOPIC_TABLE))


# -- quick looks --------------------------------------------------------------


def wine_head_rows(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The n samples with the smallest ids (a distributed top-n)."""
    return read_samples(spark, tables).orderBy("sample_id").limit(n)


def wine_grade_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Samples per grade name; unnamed or null grades are not counted."""
    named = read_samples(spark, tables).select(grade_name(F.col("quality")).alias("grade"))
    return named.where(F.col("grade").isNotNull()).groupBy("grade").agg(F.count(F.lit(1)).alias("samples"))


# -- splits -------------------------------------------------------------------


def wine_train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Exactly ceil(20%) of samples held out, chosen from a seeded hash of their ids."""
    samples = read_samples(spark, tables).select("sample_id")
    side = train_test_sides(samples, "sample_id", TEST_FRACTION, SEED)
    return samples.select("sample_id", side.alias("side"))


def kfold_training_shards(spark: SparkSession, tables: str, k: int = 2) -> DataFrame:
    """For each shard, every sample outside its fold."""
    samples = read_samples(spark, tables).select("sample_id")
    return training_shards(samples, "sample_id", k, SEED).select("shard", "sample_id")


# -- standardization and projection -------------------------------------------


def wine_standardize(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements standardized by their mean and population deviation."""
    rows = complete_measurements(read_samples(spark, tables))
    fit = fit_standardization(rows, MEASUREMENT_COLUMNS)
    return rows.select("sample_id", *[fit.column(c) for c in MEASUREMENT_COLUMNS])


def fit_preprocessor(rows: DataFrame) -> PipelineModel:
    """Standardize and project, fitted on ``rows`` (complete measurements)."""
    from pyspark.ml import Pipeline

    n = rows.count()
    return Pipeline(stages=wine_preprocessor(MEASUREMENT_COLUMNS, n, COMPONENTS)).fit(rows)


def wine_pca_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Standardized measurements projected onto the top six components."""
    rows = complete_measurements(read_samples(spark, tables))
    projected = fit_preprocessor(rows).transform(rows)
    pcs = vector_to_array("pca")
    return projected.select("sample_id", *[pcs[i].alias(f"pc{i + 1}") for i in range(COMPONENTS)])


def wine_pca_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Variance explained by each of the top six components, and its share."""
    rows = complete_measurements(read_samples(spark, tables))
    projected = fit_preprocessor(rows).transform(rows)
    pcs = vector_to_array("pca")
    scaled = vector_to_array("_scaled")
    stats = projected.agg(
        *[F.var_samp(pcs[i]).alias(f"v{i}") for i in range(COMPONENTS)],
        sum(F.var_samp(scaled[j]) for j in range(len(MEASUREMENT_COLUMNS))).alias("total"),
    )
    per_component = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("component"),
                F.col(f"v{i}").alias("explained_variance"),
                (F.col(f"v{i}") / F.col("total")).alias("explained_variance_ratio"),
            )
            for i in range(COMPONENTS)
        ]
    )
    return stats.select(F.explode(per_component).alias("c")).select("c.*")


# -- classifier ---------------------------------------------------------------


@dataclass(frozen=True)
class TrainedClassifier:
    model: PipelineModel
    preprocessor_path: str
    classifier_path: str
    holdout: DataFrame


def split_labelled(
    samples: DataFrame, *, seed: int = SEED, max_rows: int = MAX_TRAINING_ROWS
) -> tuple[DataFrame, DataFrame]:
    """The forest's training rows and the held-out fifth of the complete, labelled samples."""
    _, chosen, held_out = split_for_training(samples, seed, max_rows)
    return chosen, held_out


def split_for_training(
    samples: DataFrame, seed: int = SEED, max_rows: int = MAX_TRAINING_ROWS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All training rows, those for the forest, and the held-out ones.

    Beyond ``max_rows`` training rows, about that many are chosen for the forest
    by a seeded hash of their ids; the preprocessor is fitted on all of them.  The forest's bootstrap weights are drawn row by row in
    each partition, so the rows are laid out by id in sorted partitions, whose
    number follows from that of the rows alone.  That makes fits repeatable.
    """
    labelled = complete_measurements(samples).where(F.col("quality").isNotNull())
    side = train_test_sides(labelled, "sample_id", TEST_FRACTION, seed)
    labelled = labelled.withColumn("_side", side).withColumn("_label", F.col("quality").cast("double"))
    training = labelled.where(F.col("_side") == "train")
    rows = training.count()
    share = max_rows / max(1, rows)
    chosen = training
    if share < 1:
        draw = F.pmod(F.xxhash64("sample_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
        chosen = training.where(draw < share)
    tasks = max(4, min(rows, max_rows) // TRAINING_ROWS_PER_TASK)
    chosen = chosen.repartition(tasks, "sample_id").sortWithinPartitions("sample_id")
    return training if share < 1 else chosen, chosen, labelled.where(F.col("_side") == "test")


def train_preprocessor(samples: DataFrame, root: str, *, max_rows: int = MAX_TRAINING_ROWS) -> str:
    """Fit and save only the classifier's preprocessing half; returns its path."""
    training, _, _ = split_for_training(samples, SEED, max_rows)
    return save_model(fit_preprocessor(training), join(root, "models", "preprocessor"))


def train_grade_model(
    spark: SparkSession,
    samples: DataFrame,
    root: str,
    *,
    num_trees: int = 187,
    max_depth: int = 30,
    seed: int = SEED,
    max_rows: int = MAX_TRAINING_ROWS,
) -> TrainedClassifier:
    """Split, fit on the training side, save, and score the held-out side."""
    training, chosen, held_out = split_for_training(samples, seed, max_rows)
    chosen.persist(StorageLevel.MEMORY_AND_DISK)  # every step of the fit reads these rows
    try:
        preprocessor = fit_preprocessor(training)
        forest = grade_classifier(num_trees=num_trees, max_depth=max_depth, seed=seed, num_features=COMPONENTS).fit(
            preprocessor.transform(chosen)
        )
    finally:
        chosen.unpersist()
    model = PipelineModel([*preprocessor.stages, forest])
    pre = save_model(PipelineModel(model.stages[:PREPROCESSOR_STAGES]), join(root, "models", "preprocessor"))
    clf = save_model(PipelineModel(model.stages[PREPROCESSOR_STAGES:]), join(root, "models", "classifier"))
    holdout = score(model, held_out).select("sample_id", "quality", "prediction")
    return TrainedClassifier(model, pre, clf, holdout)


def load_halves(preprocessor_path: str, classifier_path: str) -> PipelineModel:
    """The saved preprocessor and classifier chained into one model."""
    return PipelineModel([*load_model(preprocessor_path).stages, *load_model(classifier_path).stages])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a grade model; ``prediction`` is the integer grade."""
    return model.transform(df).withColumn("prediction", F.col("_prediction").cast("int"))


def train_classifier(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Held-out samples with their true and predicted grades."""
    root = workdir or new_workspace(spark, "wine_classifier")
    return train_grade_model(spark, read_samples(spark, tables), root).holdout


def classifier_holdout_metrics(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Held-out accuracy and macro F2 of the grade classifier."""
    holdout = train_classifier(spark, tables, workdir)
    metrics = classification_metrics(holdout, "quality", "prediction", beta=2.0)
    return metrics.select("rows", "accuracy", F.col("macro_f").alias("macro_f2"))


def classifier_split_score(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Every complete sample scored by the reloaded preprocessor then classifier."""
    root = workdir or new_workspace(spark, "wine_classifier")
    samples = read_samples(spark, tables)
    trained = train_grade_model(spark, samples, root)
    preprocessor = load_model(trained.preprocessor_path)
    classifier = load_model(trained.classifier_path)
    rows = complete_measurements(samples)
    scored = classifier.transform(preprocessor.transform(rows))
    return scored.select("sample_id", F.col("_prediction").cast("int").alias("prediction"))


# -- messages -----------------------------------------------------------------


def publish_wine_topic(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Publish every sample's measurements as JSON keyed by producer shard.

    The shard is the sample's fold among ``PUBLISH_SHARDS`` random folds of
    nearly equal size, so each sample is sent exactly once.  Returns the
    key and value of the published messages, read back from the topic.
    """
    root = workdir or new_workspace(spark, "publish_wine")
    topic = Topic(RAW_TOPIC, path=join(root, "topics", RAW_TOPIC))
    samples = read_samples(spark, tables)
    shard = fold_of(samples, "sample_id", PUBLISH_SHARDS, SEED)
    key = F.concat(F.lit("producer-"), shard.cast("string"))
    value = F.encode(measurements_json(), "UTF-8")
    publish(samples.select(*envelope(RAW_TOPIC, key, value, partition=shard)), topic)
    return read_topic(spark, topic).select("key", "value")


def decode_raw_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Valid raw messages as typed measurement rows."""
    return msg.decode_raw(read_topic(spark, raw_topic(tables)))


def reject_invalid_messages(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Invalid raw messages with their reason, written to a quarantine table."""
    root = workdir or new_workspace(spark, "quarantine")
    path = join(root, "quarantine")
    msg.reject_raw(read_topic(spark, raw_topic(tables))).write.mode("overwrite").parquet(path)
    return read_parquet(spark, path)


def duplicate_message_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw messages delivered more than once (same key and value bytes)."""
    return msg.repeated_deliveries(read_topic(spark, raw_topic(tables)))


def graded_message_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Every graded message's grade code and name."""
    return msg.graded_labels(read_topic(spark, graded_topic(tables)))


# -- equivalent SQL (DuckDB dialect) -------------------------------------------

WINE_HEAD_ROWS_SQL = "SELECT * FROM wine_samples ORDER BY sample_id LIMIT 5"

_GRADE_CASE = "CASE quality " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in GRADE_NAMES.items()) + " END"

WINE_GRADE_COUNTS_SQL = f"""
SELECT {_GRADE_CASE} AS grade, count(*) AS samples
FROM wine_samples WHERE quality BETWEEN 3 AND 9 GROUP BY 1"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in MEASUREMENT_COLUMNS)

WINE_STANDARDIZE_SQL = (
    f"WITH r AS (SELECT * FROM wine_samples WHERE {_COMPLETE}), s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MEASUREMENT_COLUMNS)
    + " FROM r) SELECT sample_id, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in MEASUREMENT_COLUMNS)
    + " FROM r, s"
)

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM wine_messages WHERE value IS NOT NULL
GROUP BY topic, "partition", key, value HAVING count(*) > 1"""
