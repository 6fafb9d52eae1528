"""Feature preparation: mean imputation, vector assembly, scaling, splits and folds.

The fitted steps (imputer, scaler) are MLlib estimators: fitting is one
distributed aggregate whose model-sized result (means, deviations) reaches the
Spark driver; applying them is a projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Imputer, ImputerModel, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprig.functions.hashing import salted_bucket

SPLIT_SALT = "split42:"
FOLD_SALT = "fold42:"


def imputer(columns: Sequence[str], suffix: str = "_imp") -> Imputer:
    """Mean imputer writing ``<col><suffix>`` of the column's own type.

    NULL and NaN are missing. Integer columns receive the mean truncated toward
    zero, float columns the mean rounded to float. A column with no present value
    makes the fit fail.
    """
    return Imputer(
        inputCols=list(columns),
        outputCols=[f"{c}{suffix}" for c in columns],
        strategy="mean",
    )


def impute_mean(df: DataFrame, columns: Sequence[str], suffix: str = "_imp") -> tuple[DataFrame, ImputerModel]:
    """Fit the mean imputer on all of ``df`` and apply it; returns the table and the model."""
    model = imputer(columns, suffix).fit(df)
    return model.transform(df), model


def assembler(columns: Sequence[str], output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Pack numeric ``columns``, in order, into one vector column.

    With ``handle_invalid="error"`` a NULL or NaN input fails the job instead of
    producing a vector; ``"keep"`` passes NaN through for scoring incomplete rows.
    """
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid)


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    return assembler(columns, output).transform(df)


def scaler(input_col: str = "features", output: str = "scaled") -> StandardScaler:
    """Divide each vector entry by its sample standard deviation, without centring.

    A constant entry (deviation 0) becomes 0.
    """
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


def vector_as_array(column: str | Column) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(column) if isinstance(column, str) else column, "float64")


def split_bucket(*key: str | Column, salt: str = SPLIT_SALT) -> Column:
    """Bucket 0..99 of a row from a salted MD5 of its key (see ``functions.hashing``)."""
    return salted_bucket(salt, 100, *key)


def is_train(*key: str | Column, train_percent: int = 70, salt: str = SPLIT_SALT) -> Column:
    """True for training rows: the salted key hash mod 100 is below ``train_percent``."""
    return split_bucket(*key, salt=salt) < F.lit(train_percent)


def fold_of(*key: str | Column, folds: int = 3, salt: str = FOLD_SALT) -> Column:
    """Cross-validation fold 0..folds-1 of a row from another salted hash of its key."""
    return salted_bucket(salt, folds, *key)


def hash_split(
    df: DataFrame, key: Sequence[str | Column], train_percent: int = 70, salt: str = SPLIT_SALT
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive train and test tables by a salted key hash (no shuffle, no sort)."""
    flag = is_train(*key, train_percent=train_percent, salt=salt)
    return df.where(flag), df.where(~flag)
