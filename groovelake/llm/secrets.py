"""Secret scan whose false positives a random forest removes, in DataFrame and
MLlib operations only.

Long runs of key-like characters are candidates. Their length, character
transitions, dictionary coverage, file path and neighbouring words are the
features of a forest trained on labelled findings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# The word before a candidate, the candidate and the word after it, as groups.
# Only the candidate is consumed, as its neighbours can be candidates too.
_PLACE = (r"(?<![A-Za-z0-9+/_@.-])(?=[A-Za-z0-9+/_-]{16})"
          r"(?:(?<=((?:(?<![A-Za-z_])[A-Za-z_]{2,23}|[A-Za-z_]{24})[^A-Za-z0-9]{1,6}))|)"
          rf"({CANDIDATE})(?![\w@])(?=([^A-Za-z0-9]{{1,6}}[A-Za-z_]{{2,24}})|)")
NEAR_WORDS = r"(?i)(token|key|secret|passw|credential|auth|bearer|signature)"
HARMLESS_WORDS = r"(?i)(sha|hash|commit|checksum|digest|uuid|example|id\b)"
TEST_PATH = r"(?i)(^|[/._-])(tests?|examples?|samples?|mocks?|fixtures?|docs?)([/._-]|$)"
FEATURES = ["size", "runs", "digits", "covered", "test_path", "near_word", "harmless_word"]
# Labelled rows and dictionary words that the forest is fitted with at most.
FIT_ROWS, DICTIONARY_WORDS = 50_000, 200


@dataclass(frozen=True)
class SecretModel:
    """A fitted forest and the dictionary its coverage feature uses."""

    forest: PipelineModel | None
    words: tuple[str, ...]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Explode each text into its candidates: the columns of `docs` besides
    text, with `candidate` and `around` (the words next to it)."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "place", "around", "candidate", path)]
    where = F.col(f"`{path}`") if path in docs.columns else F.lit(None).cast("string")
    before, found, after = (F.regexp_extract_all("text", F.lit(_PLACE), F.lit(group)) for group in (1, 2, 3))
    places = F.arrays_zip(before.alias("before"), found.alias("found"), after.alias("after"))
    return (docs.select(*kept, where.alias("path"), F.explode(F.when(F.col("text").rlike(CANDIDATE), places)).alias("place"))
            .select(*kept, "path", F.col("place.found").alias("candidate"),
                    F.concat_ws(" ", "place.before", "place.after").alias("around")))


def _features(found: DataFrame, words: tuple[str, ...]) -> DataFrame:
    text, size = F.col("candidate"), F.length("candidate")
    share = lambda x: (x / F.greatest(size, F.lit(1))).cast("double")
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    without: Column = F.regexp_replace(F.lower(text), "|".join(sorted(words, key=len, reverse=True)) or "(?!)", "")
    runs = F.regexp_replace(text, "(?<=[a-z])[a-z]|(?<=[A-Z])[A-Z]|(?<=[0-9])[0-9]", "")
    around = F.col("around")
    return (found.withColumn("size", size.cast("double")).withColumn("runs", share(F.length(runs)))
            .withColumn("digits", share(F.length(F.regexp_replace(text, "[^0-9]", ""))))
            .withColumn("covered", 1 - share(F.length(without)))
            .withColumn("test_path", flag(F.col("path").rlike(TEST_PATH)))
            .withColumn("near_word", flag(around.rlike(NEAR_WORDS)))
            .withColumn("harmless_word", flag(around.rlike(HARMLESS_WORDS))))


def fit_secret_model(labelled: DataFrame, trees: int = 20, seed: int = 5) -> SecretModel:
    """Fit on `labelled` findings: text around one finding, source (its path)
    and secret (boolean). At most `FIT_ROWS` rows are used. A model fitted on no
    findings takes nothing for a secret."""
    labelled = labelled.select("text", "source", F.col("secret").cast("double").alias("label")).orderBy(F.xxhash64("text")).limit(FIT_ROWS).cache()
    common = (labelled.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("(?<![a-z])[a-z]{3,12}(?![a-z0-9])"), 0)).alias("word"))
              .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS))
    words = tuple(r.word for r in common.collect())
    forest = RandomForestClassifier(featuresCol="features", numTrees=trees, maxDepth=6, seed=seed)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(candidates(labelled), words))
    rows = rows.select("features", "label")
    model = None if rows.isEmpty() else forest.fit(rows)
    labelled.unpersist()
    if model is None:
        return SecretModel(None, words)
    return SecretModel(PipelineModel([VectorAssembler(inputCols=FEATURES, outputCol="features"), model]), words)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """One row per candidate: doc_id, candidate, probability that it is a
    secret, is_secret. `docs` needs doc_id and text, and may have source. Null
    and empty texts have no candidates; repeated rows repeat theirs."""
    docs = docs.select(*[c for c in ("doc_id", "text", "source") if c in docs.columns])
    if model.forest is None:
        return candidates(docs).select("doc_id", "candidate", F.lit(0.0).alias("probability"), F.lit(False).alias("is_secret"))
    scored = model.forest.transform(_features(candidates(docs), model.words))
    return (scored.select("doc_id", "candidate", vector_to_array("probability")[1].alias("probability"))
            .withColumn("is_secret", F.col("probability") >= 0.5))
