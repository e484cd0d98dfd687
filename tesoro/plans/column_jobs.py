"""Column jobs: roles, feature selection, filling, filtering, encoding and splitting orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.operators import encoders as E
from tesoro.operators import lexicon as L
from tesoro.operators.splits import holdout_split as split_rows
from tesoro.operators.splits import stratified_folds as fold_rows
from tesoro.plans.common import KEY, LABEL, TEXT, orders
from tesoro.sources.tables import CODED_COLUMNS, read_table

FEATURE_DENY = ("order_id", "monto", "dias_pago", "ejercicio")
IMPUTE_NUMERIC = ("monto", "dias_pago", "cod_bco")
IMPUTE_MODE = ("clase_reg", "tipo_pres")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each payment-order column: label, text, key, numeric, categorical or other."""
    raw = read_table(spark, data_dir, "payment_orders")
    return spark.createDataFrame(E.column_roles(raw, LABEL, TEXT, KEY), "column_name string, role string")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input columns: numeric and boolean columns less identifiers, amounts and dates."""
    raw = read_table(spark, data_dir, "payment_orders")
    return spark.createDataFrame(E.select_features(raw, FEATURE_DENY),
                                 "position int, column_name string, selected boolean")


def fill_missing(spark: SparkSession, data_dir: str, text_fill: str = "") -> DataFrame:
    """Missing description to ``text_fill``, missing record class to 'Indefinido'."""
    df = orders(spark, data_dir, [TEXT, "clase_reg"])
    return df.select(KEY, F.coalesce(TEXT, F.lit(text_fill)).alias(TEXT),
                     F.coalesce("clase_reg", F.lit("Indefinido")).alias("clase_reg"))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled orders whose description is present and not the text 'nan'."""
    df = orders(spark, data_dir, [LABEL, TEXT])
    stripped = F.lower(F.regexp_replace(F.col(TEXT), r"(?U)^\s+|\s+$", ""))
    return df.where(F.col(LABEL).isNotNull() & F.col(TEXT).isNotNull() & (stripped != "nan")).select(KEY, LABEL, TEXT)


def dummy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form 0/1 indicators of the coded columns' values."""
    df = orders(spark, data_dir, list(CODED_COLUMNS))
    return E.dummies_long(df, KEY, E.categories(df, CODED_COLUMNS))


def one_hot_fitted(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """One-hot slots fitted on training orders, applied to all current orders."""
    df = split_rows(orders(spark, data_dir, list(CODED_COLUMNS)), KEY, seed)
    train = df.where(F.col("split") == "train")
    return E.one_hot_slots(train, df, KEY, CODED_COLUMNS)


def impute_numeric(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """Missing amounts, days to pay and bank codes filled with the column mean or median."""
    df = orders(spark, data_dir, list(IMPUTE_NUMERIC))
    return E.impute_numeric(df, IMPUTE_NUMERIC, strategy).select(KEY, *IMPUTE_NUMERIC)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing record class and budget type filled with the most frequent value."""
    df = orders(spark, data_dir, list(IMPUTE_MODE))
    return E.impute_mode(df, IMPUTE_MODE).select(KEY, *IMPUTE_MODE)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 12345, exact: bool = False) -> DataFrame:
    """Train or test for every current order by a seeded hash of its id."""
    return split_rows(orders(spark, data_dir, []), KEY, seed, exact=exact).select(KEY, "h", "split")


def training_orders(spark: SparkSession, data_dir: str, seed: int = 12345, extra=()) -> DataFrame:
    """Labelled current orders of the training split, with ``h`` and ``target``."""
    df = orders(spark, data_dir, [LABEL, *extra])
    codes = L.encode_labels(df, KEY, LABEL)
    split = split_rows(df.where(F.col(LABEL).isNotNull()), KEY, seed)
    return L.attach_codes(split.where(F.col("split") == "train"), codes, LABEL)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Training orders dealt into ``k`` folds, each class spread evenly."""
    train = training_orders(spark, data_dir)
    return fold_rows(train, KEY, "target", "h", k).select(KEY, "target", "fold")
