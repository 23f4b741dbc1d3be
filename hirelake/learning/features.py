"""Build feature vectors from explorer columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer

NUM_HASHED_FEATURES = 1 << 15
# Spark ML requires an iteration limit. Use the maximum so that only the convergence tolerance stops training.
CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-4}

# Features available before the student responds to an offer: categorical columns and a roughly zero-centered grade.
CATEGORICAL_FEATURES = (
    "college_tier",
    "industry",
    "size_band",
    "role_title",
    "offer_level",
    "hiring_mode",
)
GRADE_FEATURE = {"grade": "coalesce(double(cgpa) - 7.5, 0)"}


def build_feature_stages(
    categorical_cols: Sequence[str], numeric_exprs: Mapping[str, str]
) -> list[Transformer]:
    """Return pipeline stages that add the `features` vector. `numeric_exprs` maps feature names to SQL expressions."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in numeric_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        FeatureHasher(
            inputCols=[*categorical_cols, *numeric_exprs],
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
    ]
