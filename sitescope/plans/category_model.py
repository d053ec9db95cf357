"""Learn from place names which places are fitness places.

A Spark ML pipeline (tokenizer, hashed term frequencies, IDF, logistic
regression) is trained on places whose categories are known, labelled by
the facility category rule, and scores the places whose categories are all
missing.  The hold-out is a fixed 20% of labelled rows chosen by a hash of
the place id, so copies of a row never straddle training and hold-out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.config import DEFAULTS, AnalysisConfig
from sitescope.functions import scoring

HOLDOUT_BUCKETS = 5  # one bucket in five is held out: 20%


def name_text(places: DataFrame) -> DataFrame:
    """Places with ``text``: primary name and all common names, space separated."""
    commons = F.concat_ws(" ", F.transform(F.col("names.common"), lambda c: c["primary"]))
    return places.withColumn("text", F.concat_ws(" ", F.col("names.primary"), commons))


def labelled_places(places: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """Rows with known categories, labelled 1.0 when the category rule holds."""
    known = places.filter(F.col("categories").isNotNull() & F.col("basic_category").isNotNull())
    label = scoring.is_category("basic_category", "categories.primary", cfg).cast("double")
    holdout = F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS)) == 0
    return name_text(known).select("id", "text", label.alias("label"), holdout.alias("is_holdout"))


def pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    terms = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[tokens, bigrams, terms, tf, idf, lr])


def fitness_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("fitness_probability", F.get(vector_to_array("probability"), 1))


def train(places: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training buckets; return the model and its hold-out metrics row."""
    rows = labelled_places(places, cfg)
    model = pipeline().fit(rows.filter(~F.col("is_holdout")))
    held = fitness_probability(model, rows.filter(F.col("is_holdout")))
    pred = (F.col("fitness_probability") >= 0.5).cast("double")
    metrics = held.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((pred == F.col("label")).cast("double")).alias("accuracy"),
        F.try_divide(F.sum(pred * F.col("label")), F.sum("label")).alias("recall"),
    )
    return model, metrics


def score_uncategorised(model: PipelineModel, places: DataFrame) -> DataFrame:
    """Places with no basic category and no categories struct, scored."""
    missing = name_text(places.filter(F.col("basic_category").isNull() & F.col("categories").isNull()))
    return fitness_probability(model, missing).select(
        "id", "fitness_probability", (F.col("fitness_probability") >= 0.5).alias("is_fitness")
    )
