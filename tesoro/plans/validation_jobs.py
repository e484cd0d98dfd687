"""Validation jobs: naive Bayes, fold ensembles, holdout validation and cross-validated class scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions import text as T
from tesoro.operators import bayes as B
from tesoro.operators import cleaning
from tesoro.operators import lexicon as L
from tesoro.operators import metrics as M
from tesoro.operators.splits import holdout_split, seeded_hash, stratified_folds
from tesoro.plans.common import KEY, LABEL, TEXT, lemmas, lexicon_tokens, orders, spanish_stopwords
from tesoro.session import run_dir

SEED = 12345


def _labelled_split(spark: SparkSession, data_dir: str, clean: bool) -> DataFrame:
    """Current labelled orders with codes, holdout split and tokens (cleaned words or lexicon tokens)."""
    df = orders(spark, data_dir, [TEXT, LABEL])
    codes = L.encode_labels(df, KEY, LABEL)
    df = L.attach_codes(df.where(F.col(LABEL).isNotNull()), codes, LABEL)
    df = holdout_split(df, KEY, SEED)
    if clean:
        df = cleaning.clean_text(df, KEY, TEXT, spanish_stopwords(spark, data_dir), lemmas(spark, data_dir),
                                 out="clean")
        return df.withColumn("tokens", T.words("clean")).drop("clean")
    return lexicon_tokens(df, spanish_stopwords(spark, data_dir))


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes log joints of every test order and training class, with the predicted class."""
    df = _labelled_split(spark, data_dir, clean=True).cache()
    model = B.fit(df.where(F.col("split") == "train"), KEY, LABEL, "tokens")
    scored = B.log_joints(model, df.where(F.col("split") == "test"), [KEY], "tokens").withColumn("_best", B.likeliest(model))
    return B.long_joints(model, scored, [KEY, "_best"], LABEL).select(KEY, LABEL, "log_joint", (F.col(LABEL) == F.col("_best")).alias("predicted"))


def fold_ensemble(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sum of the naive Bayes posteriors of ``k`` fold models on the test orders; the largest wins."""
    df = _labelled_split(spark, data_dir, clean=True).cache()
    n_codes = df.agg(F.max("target")).first()[0] + 1
    train = stratified_folds(df.where(F.col("split") == "train"), KEY, "target", "h", k).cache()
    model = B.fit(train, KEY, "target", "tokens", "fold")
    test = df.where(F.col("split") == "test").withColumn("fold", F.explode(F.lit(model.folds)))
    odds = F.transform("log_joints", lambda x: F.coalesce(F.exp(x - F.array_max("log_joints")), F.lit(0.0)))
    each = B.log_joints(model, test, [KEY, "fold"], "tokens").select(KEY, odds.alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    summed = each.withColumn("total", total).groupBy(KEY).agg(*[F.sum(F.get("odds", F.lit(i)) / F.col("total")).alias(f"p{c}") for i, c in enumerate(model.labels)])
    out = summed.select(KEY, F.array(*[F.col(f"p{c}") if c in model.labels else F.lit(0.0) for c in range(n_codes)]).alias("proba_sum"))
    return out.select(KEY, "proba_sum", M.argmax_position(F.col("proba_sum"))["pos"].cast("int").alias("predicted"))


def holdout_validate(spark: SparkSession, data_dir: str, valid_seed: int = 42) -> DataFrame:
    """Naive Bayes fitted on training orders less a validation part (seeded hash), scored on that part."""
    df = _labelled_split(spark, data_dir, clean=True).where(F.col("split") == "train")
    df = df.withColumn("valid", (seeded_hash(KEY, valid_seed) % 100) < 20).cache()
    fit_rows, valid = df.where(~F.col("valid")), df.where(F.col("valid"))
    model = B.fit(fit_rows, KEY, LABEL, "tokens")
    scored = B.log_joints(model, valid, [KEY, LABEL], "tokens").select(LABEL, B.likeliest(model).alias("pred"), F.lit(1).alias("_all"))
    acc = M.accuracy(scored, ["_all"], LABEL, "pred")
    kappa = M.cohen_kappa(scored, ["_all"], LABEL, "pred")
    n_fit = fit_rows.count()
    return acc.join(kappa, "_all").select(F.lit(n_fit).alias("n_fit"), F.col("n").alias("n_valid"), "accuracy",
                                          "kappa")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``k``-fold cross-validated accuracy and kappa of the class-score classifier on training orders."""
    df = _labelled_split(spark, data_dir, clean=False).where(F.col("split") == "train")
    folded = stratified_folds(df, KEY, "target", "h", k).cache()
    codes = L.label_values(folded, "target")
    table = L.token_table(L.rest_lexicons(folded, "target", "tokens", "fold", list(range(k))), "target", codes, ["fold"])
    sums = L.token_sums(L.occurrences(folded, [KEY, "fold", "target"], "tokens"), table, [KEY, "fold", "target"], ["fold"])
    scores = F.array(*[f"v{i}" for i in range(len(codes))])
    best = F.get(F.lit(codes), F.array_position("scores", F.array_max("scores")).cast("int") - 1)
    scored = sums.withColumn("scores", scores).select("fold", "target", F.when(F.array_max("scores") > 0, best).otherwise(0).alias("pred"))
    acc = M.accuracy(scored, ["fold"], "target", "pred")
    kappa = M.cohen_kappa(scored, ["fold"], "target", "pred")
    rows = acc.join(kappa, "fold").select(F.col("fold").cast("int"), "n", "accuracy", "kappa")
    mean = rows.agg(F.lit(None).cast("int").alias("fold"), F.sum("n").alias("n"), F.avg("accuracy").alias("accuracy"),
                    F.avg("kappa").alias("kappa"))
    return rows.unionByName(mean)


def suspect_labels(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Labelled orders whose class differs from the one that the other orders' wording suggests, for clerks to check.

    Orders are dealt into ``groups`` by a hash, and each group is judged by naive Bayes fitted on the others, so an order's
    own class never speaks for itself. ``margin`` says by how much the suggested class is likelier (log scale).
    """
    df = _labelled_split(spark, data_dir, clean=True).select(KEY, LABEL, "tokens", (F.col("h") % groups).alias("fold"))
    path = run_dir(spark, "suspect-labels")
    df.write.parquet(path)
    df = spark.read.parquet(path)
    model = B.fit(df, KEY, LABEL, "tokens", "fold")
    scored = B.log_joints(model, df, [KEY, LABEL, "fold"], "tokens").withColumn("suggested_class", B.likeliest(model))
    own = F.get("log_joints", F.array_position(F.lit(model.labels), F.col(LABEL)).cast("int") - 1)
    return scored.where(F.col(LABEL) != F.col("suggested_class")).select(KEY, LABEL, "suggested_class", (F.array_max("log_joints") - own).alias("margin"))
