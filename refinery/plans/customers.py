"""Customer refinement: landing -> bronze -> silver -> gold, and its audits.

Bronze is an unchanged copy of the landing data.  Silver keeps one cleaned
version per customer: the latest purchase wins (a null purchase time counts
as earliest), then the latest arrival.  Gold summarises silver per city and
product category and is rewritten clustered by city for file skipping.

Every job takes the folder holding the raw ``customer_landing`` Parquet
table and writes its layers into a fresh workspace under the session's
checkpoint folder (or ``workdir`` when given).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from refinery.operators.cleaning import (
    calendar_date,
    clamp_negative,
    fill_defaults,
    latest_version,
    narrow_int,
)
from refinery.operators.profiling import (
    approx_distinct_per_group,
    column_profile,
    late_versions,
    versions_per_key,
)
from refinery.operators.metrics import regression_metrics
from refinery.operators.models import (
    category_indexer,
    income_regressor,
    load_model,
    required_bins,
    save_model,
)
from refinery.operators.summaries import frequency_index, segment_summary
from refinery.sources.tables import (
    append_layer,
    clustered_rewrite,
    lookup_rewrite,
    overwrite_layer,
    read_layer,
    read_parquet,
    read_written,
    table_path,
)
from refinery.workspace import join, lasting_root, new_workspace

LANDING_TABLE = "customer_landing"

LANDING_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("age", LongType()),
        StructField("income", DoubleType()),
        StructField("city", StringType()),
        StructField("last_purchase", TimestampNTZType()),
        StructField("product_category", StringType()),
        StructField("satisfaction_score", LongType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

# Survivor order of a customer's versions: latest purchase, then latest arrival.
VERSION_ORDER = ("last_purchase", "ingested_at")

# Files that one day's customer versions are spread over at most.
FILES_PER_DAY = 8

# Defaults for fields missing in the survivor.
SILVER_DEFAULTS = {"product_category": "Unknown", "satisfaction_score": 3}

SILVER_COLUMNS = (
    "user_id",
    "age",
    "income",
    "city",
    "product_category",
    "satisfaction_score",
    "purchase_date",
)


@dataclass(frozen=True)
class Layers:
    """Locations of one refinement run's layers."""

    root: str
    fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return join(self.root, "bronze")

    @property
    def silver(self) -> str:
        return join(self.root, "silver")

    @property
    def gold(self) -> str:
        return join(self.root, "gold")

    @property
    def gold_clustered(self) -> str:
        return join(self.root, "gold_clustered")


def read_landing(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet(spark, table_path(tables, LANDING_TABLE), LANDING_SCHEMA)


def clean_versions(df: DataFrame, *also: str) -> DataFrame:
    """Type, clamp and date each landing row; keeps the ordering columns, and others if asked to."""
    return df.select(
        "user_id",
        narrow_int("age").alias("age"),
        clamp_negative("income").alias("income"),
        "city",
        "product_category",
        "satisfaction_score",
        calendar_date("last_purchase").alias("purchase_date"),
        *VERSION_ORDER,
        *also,
    )


def refine_silver(bronze: DataFrame) -> DataFrame:
    """One cleaned, filled row per customer (all null ids are one customer)."""
    survivors = latest_version(clean_versions(bronze), "user_id", VERSION_ORDER)
    return fill_defaults(survivors, SILVER_DEFAULTS).select(*SILVER_COLUMNS)


def bronze_job(spark: SparkSession, tables: str, layers: Layers) -> DataFrame:
    landing_path = table_path(tables, LANDING_TABLE)
    overwrite_layer(read_landing(spark, tables), layers.bronze, sources=[landing_path], fmt=layers.fmt)
    return read_layer(spark, layers.bronze, layers.fmt)


def silver_job(spark: SparkSession, layers: Layers) -> DataFrame:
    bronze = read_layer(spark, layers.bronze, layers.fmt)
    overwrite_layer(refine_silver(bronze), layers.silver, sources=[layers.bronze], fmt=layers.fmt)
    return read_layer(spark, layers.silver, layers.fmt)


def gold_job(spark: SparkSession, layers: Layers, clustered_files: int | None = None) -> DataFrame:
    silver = read_layer(spark, layers.silver, layers.fmt)
    overwrite_layer(segment_summary(silver), layers.gold, sources=[layers.silver], fmt=layers.fmt)
    gold = read_layer(spark, layers.gold, layers.fmt)
    clustered_rewrite(
        gold, layers.gold_clustered, "city", num_files=clustered_files, source=layers.gold, fmt=layers.fmt
    )
    return read_layer(spark, layers.gold_clustered, layers.fmt)


def refine_all(spark: SparkSession, tables: str, workdir: str | None = None, fmt: str = "parquet") -> Layers:
    """Run bronze, silver and gold; returns where the layers live."""
    layers = Layers(workdir or new_workspace(spark, "medallion"), fmt)
    bronze_job(spark, tables, layers)
    silver_job(spark, layers)
    gold_job(spark, layers)
    return layers


# -- registered jobs ---------------------------------------------------------


def bronze_ingest(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Copy landing data unchanged into bronze, replacing what was there."""
    layers = Layers(workdir or new_workspace(spark, "bronze"))
    return bronze_job(spark, tables, layers)


def silver_clean(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Refine bronze into silver: one cleaned, filled version per customer."""
    layers = Layers(workdir or new_workspace(spark, "silver"))
    bronze_job(spark, tables, layers)
    return silver_job(spark, layers)


def medallion_gold(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Run all three layers and return the clustered gold summary."""
    layers = refine_all(spark, tables, workdir)
    return read_layer(spark, layers.gold_clustered, layers.fmt)


def gold_clustered_rewrite(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Gold rewritten to a new location with files holding disjoint city ranges."""
    layers = refine_all(spark, tables, workdir)
    return read_layer(spark, layers.gold_clustered, layers.fmt)


def gold_file_ranges(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Per file of the clustered gold table: its city range and row counts.

    Shows what readers filtering on city can skip: ranges of different files
    never overlap, and null cities sit in files of their own.
    """
    layers = refine_all(spark, tables, workdir)
    gold = read_layer(spark, layers.gold_clustered, layers.fmt)
    return gold.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.min("city").alias("min_city"),
        F.max("city").alias("max_city"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("city").isNull()).alias("null_city_rows"),
    )


def silver_lookup_layout(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Silver laid out for readers who look up a customer or a purchase date, with the file of each row."""
    layers = Layers(workdir or new_workspace(spark, "silver_lookup"))
    bronze_job(spark, tables, layers)
    path = join(layers.root, "silver_lookup")
    lookup_rewrite(silver_job(spark, layers), path, "purchase_date", "user_id", source=layers.silver)
    return read_layer(spark, path).select(*SILVER_COLUMNS, F.col("_metadata.file_name").alias("file"))


def landing_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, nulls and distinct values of every landing column."""
    return column_profile(read_landing(spark, tables))


def silver_change_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many rows refinement removes as repeats or superseded versions, and how many it fixes."""
    landing = read_landing(spark, tables)
    rest = [c for c in landing.columns if c != "user_id" and c not in VERSION_ORDER]
    customers = (
        landing.groupBy(*landing.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("user_id")
        .agg(
            F.sum("copies").alias("landed"),
            F.count(F.lit(1)).alias("versions"),
            F.max(F.struct(*VERSION_ORDER, *rest)).alias("latest"),
        )
    )
    landed, versions = F.coalesce(F.sum("landed"), F.lit(0)), F.coalesce(F.sum("versions"), F.lit(0))
    return customers.agg(
        landed.alias("landing_rows"),
        (landed - versions).alias("exact_repeats"),
        (versions - F.count(F.lit(1))).alias("superseded_rows"),
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("latest.income") < 0).alias("incomes_clamped"),
        F.count_if(F.col("latest.product_category").isNull()).alias("categories_filled"),
        F.count_if(F.col("latest.satisfaction_score").isNull()).alias("scores_filled"),
    )


def duplicate_user_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Customers landing more than once, with their versions and arrival span."""
    report = versions_per_key(read_landing(spark, tables), "user_id", "ingested_at", "last_purchase")
    return report.select(
        "user_id",
        "landing_rows",
        "distinct_versions",
        "first_ingested_at",
        "last_ingested_at",
        F.col("latest_event").alias("latest_purchase"),
    )


def late_version_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per arrival day: distinct versions, and those arriving after a newer one."""
    landing = read_landing(spark, tables).where(
        F.col("user_id").isNotNull() & F.col("last_purchase").isNotNull()
    )
    versions = landing.dropDuplicates(["user_id", "ingested_at"])
    flagged = late_versions(versions, "user_id", "ingested_at", "last_purchase")
    return flagged.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("late").alias("late_versions"),
    )


def customer_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version silver ever held, with the period in which it was the customer's latest.

    A version enters when no newer one of its customer had landed before it.
    Deciding that is spread over a customer's arrival times; only entries,
    few of which a customer with unrelated values has, are put in order.
    Copies stay in until then, which saves shuffling all rows to find them.
    """
    customer = F.coalesce(F.col("user_id").cast("string"), F.lit("none"))
    earliest = F.lit("0001-01-01").cast("timestamp_ntz")
    landed = (
        read_landing(spark, tables)
        .withColumn("customer", customer)
        .withColumn("newest", F.coalesce("last_purchase", earliest))
    )
    entries = late_versions(landed, "customer", "ingested_at", "newest").where(~F.col("late"))
    following = F.lead("ingested_at").over(Window.partitionBy("user_id").orderBy("ingested_at"))
    # A row that its own copy follows would be valid for no time at all.
    periods = entries.withColumn("valid_to", following).where("valid_to IS NULL OR valid_to > ingested_at")
    cleaned = clean_versions(periods, "valid_to")
    return fill_defaults(cleaned, SILVER_DEFAULTS).select(
        *SILVER_COLUMNS, F.col("ingested_at").alias("valid_from"), "valid_to"
    )


def segment_distinct_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers per landed city and category, values as landed."""
    landing = read_landing(spark, tables)
    est = approx_distinct_per_group(landing, ["city", "product_category"], "user_id")
    return est.select("city", "product_category", F.col("approx_distinct").alias("approx_users"))


def segment_string_index(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """City and category vocabularies of gold, numbered by descending frequency."""
    layers = refine_all(spark, tables, workdir)
    gold = read_layer(spark, layers.gold_clustered, layers.fmt).where(F.col("city").isNotNull())
    return frequency_index(gold, ["city", "category"])



# -- daily upserts ------------------------------------------------------------


def apply_daily_upserts(spark: SparkSession, landing: DataFrame, root: str) -> str:
    """Add the survivors of every arrival day that has new rows, and log what was read.

    Each day leaves one row per customer in a partition of its own; silver is
    the latest version over all days.  A day is logged with its number of rows
    after its partition is complete.  A rerun or restart skips days whose
    number is unchanged and rewrites the partitions of the others, so rows that
    land later on a logged day are taken in.  Returns the path of the daily
    survivors.
    """
    log_path, changes = join(root, "applied_batches"), join(root, "daily_versions")
    log = read_written(spark, log_path, StructType().add("batch_date", DateType()).add("landed_rows", LongType()))
    log = log.groupBy("batch_date").agg(F.max("landed_rows").alias("landed_rows"))
    dated = landing.withColumn("batch_date", F.to_date("ingested_at")).where("batch_date is not null")
    landed = dated.groupBy("batch_date").agg(F.count(F.lit(1)).alias("landed_rows"))
    days = landed.join(log, ["batch_date", "landed_rows"], "left_anti").collect()
    if days:
        new_days = F.col("batch_date").isin([row.batch_date for row in days])
        first = min(row.batch_date for row in days).isoformat()
        # The range on the raw column reaches the Parquet reader as a filter.
        incoming = dated.where(F.col("ingested_at") >= F.lit(first).cast("timestamp_ntz")).where(new_days)
        ordered = F.struct(*VERSION_ORDER, *(c for c in SILVER_COLUMNS if c != "user_id" and c not in VERSION_ORDER))
        survivors = (
            clean_versions(incoming).withColumn("batch_date", F.to_date("ingested_at"))
            .groupBy("user_id", "batch_date").agg(F.max(ordered).alias("latest"))
            .select("user_id", "latest.*", "batch_date")
        )
        survivors.repartition("batch_date", F.pmod(F.xxhash64("user_id"), F.lit(FILES_PER_DAY))).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(changes)
        spark.createDataFrame(days, "batch_date date, landed_rows long").coalesce(1).write.mode("append").parquet(log_path)
    return changes


def silver_from_state(spark: SparkSession, changes: str) -> DataFrame:
    """Silver as of the days applied so far."""
    versions = read_parquet(spark, changes).drop("batch_date")
    return fill_defaults(latest_version(versions, "user_id", VERSION_ORDER), SILVER_DEFAULTS).select(*SILVER_COLUMNS)


def silver_upsert_batches(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Silver built by merging each arrival day's landing rows in date order."""
    root = workdir or new_workspace(spark, "silver_upsert")
    state = apply_daily_upserts(spark, read_landing(spark, tables), root)
    return silver_from_state(spark, state)


# -- income regressor ---------------------------------------------------------

EXPERIMENT = "CustomerIncomePrediction"
REGRESSOR_CATEGORICAL = ("city", "category")
REGRESSOR_NUMERIC = ("total_customers",)
REGRESSOR_LABEL = "average_income"
TRAINING_PARTITIONS = 4
SCORED_COLUMNS = ("city", "category", "total_customers", "average_income", "prediction")


def regressor_training_rows(gold: DataFrame) -> DataFrame:
    """Segments with a city and a mean income, laid out alike however gold was written.

    The forest draws its samples partition by partition in row order, so equal
    layouts make fits repeatable.
    """
    rows = gold.where(F.col("city").isNotNull() & F.col(REGRESSOR_LABEL).isNotNull())
    keys = list(REGRESSOR_CATEGORICAL)
    return rows.repartition(TRAINING_PARTITIONS, *keys).sortWithinPartitions(*keys)


def fit_income_model(gold: DataFrame, *, num_trees: int = 50, max_depth: int = 5, seed: int = 42):
    """Index cities and categories over gold, then fit the forest on the training rows.

    The vocabularies come from every gold row with a city, so they are the
    ones ``segment_string_index`` reports; the forest sees only rows with a
    mean income.  Both are saved together as one pipeline model.
    """
    from pyspark.ml import PipelineModel

    segments = gold.where(F.col("city").isNotNull())
    indexer = category_indexer(REGRESSOR_CATEGORICAL).fit(segments)
    bins = required_bins(segments, REGRESSOR_CATEGORICAL)
    pipeline = income_regressor(
        REGRESSOR_CATEGORICAL,
        REGRESSOR_NUMERIC,
        REGRESSOR_LABEL,
        num_trees=num_trees,
        max_depth=max_depth,
        seed=seed,
        max_bins=bins,
    )
    fitted = pipeline.fit(indexer.transform(regressor_training_rows(gold)))
    return PipelineModel([indexer, *fitted.stages])


@dataclass(frozen=True)
class RegressorRun:
    run_id: str
    model_path: str
    runs_path: str
    predictions: DataFrame


def runs_table(spark: SparkSession) -> str:
    """Where the records of all training runs are kept."""
    return join(lasting_root(spark), "refinery", "runs", EXPERIMENT)


def train_and_record(
    spark: SparkSession,
    gold: DataFrame,
    root: str,
    *,
    runs_path: str | None = None,
    num_trees: int = 50,
    max_depth: int = 5,
    seed: int = 42,
    also: Sequence[Column] = (),
) -> RegressorRun:
    """Fit on gold, save the model, score the training rows, append a run record that begins with ``also``.

    The metrics describe the training rows, which is what the run records.
    Runs of all sessions share one table under the configured checkpoint
    folder unless ``runs_path`` names another.
    """
    import uuid

    run_id = uuid.uuid4().hex
    training = regressor_training_rows(gold)
    model = fit_income_model(gold, num_trees=num_trees, max_depth=max_depth, seed=seed)
    model_path = save_model(model, join(root, "models", run_id))
    predictions = model.transform(training).select(*SCORED_COLUMNS)
    runs_path = runs_path or runs_table(spark)
    record = regression_metrics(predictions, REGRESSOR_LABEL, "prediction").select(
        *also,
        F.lit(EXPERIMENT).alias("experiment"),
        F.lit(run_id).alias("run_id"),
        F.lit(num_trees).cast("int").alias("num_trees"),
        F.lit(max_depth).cast("int").alias("max_depth"),
        F.col("rows").alias("training_rows"),
        "rmse",
        "r2",
        F.lit(model_path).alias("model_path"),
    )
    append_layer(record.coalesce(1), runs_path)
    return RegressorRun(run_id, model_path, runs_path, predictions)


def _gold_for_training(spark: SparkSession, tables: str, workdir: str | None) -> tuple[DataFrame, str]:
    layers = refine_all(spark, tables, workdir)
    return read_layer(spark, layers.gold_clustered, layers.fmt), layers.root


def train_regressor(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Fit the income forest on gold and return the scored training rows."""
    gold, root = _gold_for_training(spark, tables, workdir)
    return train_and_record(spark, gold, root).predictions


def regressor_training_metrics(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Training-set RMSE and R^2 of the income forest."""
    gold, root = _gold_for_training(spark, tables, workdir)
    run = train_and_record(spark, gold, root)
    return regression_metrics(run.predictions, REGRESSOR_LABEL, "prediction")


def regressor_saved_score(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Score gold with the income forest reloaded from storage."""
    gold, root = _gold_for_training(spark, tables, workdir)
    run = train_and_record(spark, gold, root)
    reloaded = load_model(run.model_path)
    return reloaded.transform(regressor_training_rows(gold)).select(*SCORED_COLUMNS)


def customer_income_end_to_end(
    spark: SparkSession, tables: str, workdir: str | None = None, runs_path: str | None = None
) -> DataFrame:
    """Landing to gold, then fit and record the regressor; returns the run record."""
    gold, root = _gold_for_training(spark, tables, workdir)
    run = train_and_record(spark, gold, root, runs_path=runs_path)
    return read_parquet(spark, run.runs_path).where(F.col("run_id") == run.run_id)


# -- equivalent SQL (DuckDB dialect) over the raw ``customer_landing`` table ----

_SILVER_CTE = """
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY user_id
           ORDER BY last_purchase DESC NULLS LAST, ingested_at DESC NULLS LAST,
                    age DESC NULLS LAST, income DESC NULLS LAST, city DESC NULLS LAST,
                    product_category DESC NULLS LAST, satisfaction_score DESC NULLS LAST) AS rn
  FROM customer_landing
), silver AS (
  SELECT user_id, CAST(age AS INTEGER) AS age,
         CASE WHEN income < 0 THEN 0.0 ELSE income END AS income,
         city, coalesce(product_category, 'Unknown') AS product_category,
         coalesce(satisfaction_score, 3) AS satisfaction_score,
         CAST(last_purchase AS DATE) AS purchase_date
  FROM ranked WHERE rn = 1
)"""

SILVER_CUSTOMERS_SQL = f"WITH {_SILVER_CTE} SELECT * FROM silver"

GOLD_SEGMENT_SUMMARY_SQL = f"""
WITH {_SILVER_CTE}
SELECT city, product_category AS category,
       count(user_id) AS total_customers,
       avg(income) AS average_income,
       avg(satisfaction_score) AS avg_satisfaction
FROM silver GROUP BY 1, 2"""

BRONZE_COPY_SQL = "SELECT * FROM customer_landing"

LANDING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_values FROM customer_landing"
    for c in (
        "user_id",
        "age",
        "income",
        "city",
        "last_purchase",
        "product_category",
        "satisfaction_score",
        "ingested_at",
    )
)

SILVER_CHANGE_COUNTS_SQL = f"""
WITH {_SILVER_CTE}, d AS (SELECT DISTINCT * FROM customer_landing)
SELECT (SELECT count(*) FROM customer_landing) AS landing_rows,
       (SELECT count(*) FROM customer_landing) - (SELECT count(*) FROM d) AS exact_repeats,
       (SELECT count(*) FROM d) - (SELECT count(*) FROM ranked WHERE rn = 1) AS superseded_rows,
       (SELECT count(*) FROM ranked WHERE rn = 1) AS silver_rows,
       (SELECT count(*) FROM ranked WHERE rn = 1 AND income < 0) AS incomes_clamped,
       (SELECT count(*) FROM ranked WHERE rn = 1 AND product_category IS NULL) AS categories_filled,
       (SELECT count(*) FROM ranked WHERE rn = 1 AND satisfaction_score IS NULL) AS scores_filled"""

DUPLICATE_USER_VERSIONS_SQL = """
SELECT user_id, count(*) AS landing_rows,
       count(DISTINCT (age, income, city, last_purchase, product_category, satisfaction_score, ingested_at))
         AS distinct_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       max(last_purchase) AS latest_purchase
FROM customer_landing WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 1"""

LATE_VERSION_COUNTS_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM customer_landing
  WHERE user_id IS NOT NULL AND last_purchase IS NOT NULL
), flagged AS (
  SELECT ingested_at,
         coalesce(max(last_purchase) OVER (PARTITION BY user_id ORDER BY ingested_at
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > last_purchase, false) AS late
  FROM v
)
SELECT CAST(ingested_at AS DATE) AS ingest_date, count(*) AS versions,
       count(*) FILTER (WHERE late) AS late_versions
FROM flagged GROUP BY 1"""

CUSTOMER_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM customer_landing), entered AS (
  SELECT *, max(coalesce(last_purchase, TIMESTAMP '0001-01-01')) OVER (
           PARTITION BY user_id ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM v
  QUALIFY prior IS NULL OR prior <= coalesce(last_purchase, TIMESTAMP '0001-01-01')
)
SELECT user_id, CAST(age AS INTEGER) AS age, CASE WHEN income < 0 THEN 0.0 ELSE income END AS income, city,
       coalesce(product_category, 'Unknown') AS product_category,
       coalesce(satisfaction_score, 3) AS satisfaction_score, CAST(last_purchase AS DATE) AS purchase_date,
       ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY user_id ORDER BY ingested_at) AS valid_to
FROM entered"""

SEGMENT_STRING_INDEX_SQL = f"""
WITH {_SILVER_CTE}, gold AS (
  SELECT city, product_category AS category FROM silver GROUP BY 1, 2
), vocab AS (
  SELECT 'city' AS column_name, city AS value FROM gold WHERE city IS NOT NULL
  UNION ALL
  SELECT 'category', category FROM gold WHERE city IS NOT NULL
), counted AS (
  SELECT column_name, value, count(*) AS n FROM vocab GROUP BY 1, 2
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C" ASC) - 1 AS DOUBLE)
         AS idx
FROM counted"""
