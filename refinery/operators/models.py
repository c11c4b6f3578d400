"""MLlib pipelines for the income regressor and the wine grade classifier.

Fitting is separate from applying: a fitted ``PipelineModel`` scores batch
and streaming DataFrames alike, and is saved whole or in halves with MLlib
persistence so that another job (or a stream) can reload it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PCA,
    ElementwiseProduct,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.forest import DeepForest


def category_indexer(categorical: Sequence[str]) -> StringIndexer:
    """Number each categorical column's values by descending frequency."""
    return StringIndexer(
        inputCols=list(categorical), outputCols=[f"{c}_idx" for c in categorical], stringOrderType="frequencyDesc"
    )


def income_regressor(
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    *,
    num_trees: int = 50,
    max_depth: int = 5,
    seed: int = 42,
    max_bins: int = 32,
) -> Pipeline:
    """Assemble indexed and numeric features and fit a random forest.

    Indexed columns carry nominal metadata, so the forest splits them as
    categories; ``max_bins`` must be at least the largest vocabulary.
    """
    indexed = [f"{c}_idx" for c in categorical]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=[*indexed, *numeric], outputCol="features"),
            RandomForestRegressor(
                featuresCol="features",
                labelCol=label,
                predictionCol="prediction",
                numTrees=num_trees,
                maxDepth=max_depth,
                seed=seed,
                maxBins=max_bins,
            ),
        ]
    )


def required_bins(df: DataFrame, categorical: Sequence[str], floor: int = 32) -> int:
    """Smallest ``maxBins`` that fits every categorical column's vocabulary."""
    sizes = df.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    return max([floor, *[int(sizes[c]) for c in categorical]])


def wine_preprocessor(features: Sequence[str], rows: int, components: int = 6) -> list:
    """Standardize (population deviation) and project onto top components.

    MLlib's ``StandardScaler`` divides by the sample deviation; multiplying
    by ``sqrt(n / (n - 1))`` turns that into the population deviation.  The
    projection follows standardization, so the data it sees is centred.
    """
    factor = (rows / (rows - 1)) ** 0.5 if rows > 1 else 1.0
    return [
        VectorAssembler(inputCols=list(features), outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="_sample_scaled", withMean=True, withStd=True),
        ElementwiseProduct(
            inputCol="_sample_scaled", outputCol="_scaled", scalingVec=Vectors.dense([factor] * len(features))
        ),
        PCA(k=components, inputCol="_scaled", outputCol="pca"),
    ]


def grade_classifier(
    *, num_trees: int = 187, max_depth: int = 30, seed: int = 42, num_features: int = 6
) -> DeepForest:
    """Random forest over the projected features, grades as class labels.

    Each split considers the integer square root of the feature count as
    candidates (2 of 6), the usual default for classification forests.
    """
    return DeepForest(num_trees, max_depth, max(1, math.isqrt(num_features)), seed)


def split_pipeline(model: PipelineModel, at: int) -> tuple[PipelineModel, PipelineModel]:
    """Cut a fitted pipeline into a preprocessor and a predictor."""
    return PipelineModel(model.stages[:at]), PipelineModel(model.stages[at:])


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
