"""Toxicity scores from a weighted lexicon with exception phrases.

Texts are folded first: case, compatibility forms, look-alike letters of other
scripts, and digits or signs that stand for letters inside a word. An
Aho-Corasick automaton then finds the lexicon's words and stems at word starts.
Their weights add up unless the hit lies in an exception phrase, and the sum is
normalised by the text's length on a log scale, as one insult marks a long text
too. Lexicon, weights, exceptions and the decision point are learned from
labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that learning reads at most; more are sampled down to it.
LEARNING_ROWS = 30_000
# Labelled documents that one task reads.
TASK_ROWS = 1000
# Share of a term's documents that must be toxic; its least number of toxic
# documents and their least share of all toxic ones, which keeps out words that
# merely occur in a much copied document; the endings that make a common
# beginning a stem.
PRECISION, LEAST_DOCS, LEAST_SHARE, STEM_ENDINGS = 0.9, 4, 0.02, 4
STEM_LENGTHS = (4, 5, 6)
DECISION = 0.7
SCALE_WORDS = 20

# Letters that look like Latin ones (Cyrillic, then Greek), and signs used for letters.
LOOK_ALIKES = str.maketrans("авсԁеһіјкмпорԛѕтуѵԝхαβεηικνορτυχ", "abcdehijkmnopqstuvwxabenikvoptux")
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i"}
_SIGN = re.compile(r"[0134578@$!|](?<![0-9@$!|].)(?=[^\W\d_])")
_OTHER_SCRIPT = re.compile("[Ͱ-ԯ]")
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """A text in the form in which terms are compared."""
    if not text.isascii() and not unicodedata.is_normalized("NFKC", text):
        text = unicodedata.normalize("NFKC", text)
    text = text.lower()
    if _OTHER_SCRIPT.search(text):
        text = text.translate(LOOK_ALIKES)
    return _SIGN.sub(lambda m: SIGNS[m[0]], text)


@dataclass(frozen=True)
class Lexicon:
    """Weights of words and stems (a stem ends in *), exception phrases, and
    the evidence at which a text counts as toxic."""

    terms: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    decision: float = 1.0

    def matcher(self):
        """A function from a folded text to its hits: (start, end, weight)."""
        automaton = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            automaton.add_word(term.rstrip("*"), (len(term.rstrip("*")), term.endswith("*"), weight))
        for phrase in self.exceptions:
            if phrase not in automaton:
                automaton.add_word(phrase, (len(phrase), False, None))
        if not len(automaton):
            return lambda text: []
        automaton.make_automaton()

        def hits(text: str) -> list[tuple[int, int, float]]:
            found, excused = [], []
            for last, (size, stem, weight) in automaton.iter(text):
                start, end = last + 1 - size, last + 1
                if (start and text[start - 1].isalpha()) or (not stem and end < len(text) and text[end].isalpha()):
                    continue
                (excused if weight is None else found).append((start, end, weight))
            return [h for h in found if not any(a <= h[0] and h[1] <= b for a, b, _ in excused)]

        return hits


def evidence(text: str, hits: list[tuple[int, int, float]]) -> float:
    """Summed weights over the log of the text's length in words."""
    return sum(h[2] for h in hits) / math.log2(2 + (text.count(" ") + 1) / SCALE_WORDS) if hits else 0.0


def _evidence_column(lexicon: Lexicon):
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        hits = lexicon.matcher()
        folded = (fold(t or "") for t in texts)
        return pd.Series([evidence(t, hits(t)) for t in folded], dtype="float64")
    return of


def _word_documents(batches):
    """Per task, the number of toxic and other documents of each word."""
    toxic, other = Counter(), Counter()
    for rows in batches:
        for text, label in zip(rows["text"], rows["toxic"]):
            (toxic if label else other).update(set(_WORD.findall(fold(text))))
    words = list(toxic.keys() | other.keys())
    yield pd.DataFrame({"term": words, "toxic": [toxic[w] for w in words], "other": [other[w] for w in words]})


def _phrases(lexicon: Lexicon):
    """Per hit, the phrases it forms with the word before and the word after."""
    def run(batches):
        hits = lexicon.matcher()
        for rows in batches:
            out = set()
            for k, (text, label) in enumerate(zip(rows["text"], rows["toxic"])):
                text = fold(text)
                for start, end, _ in hits(text):
                    end += len(re.match(r"[^\W\d_]*", text[end:end + 64])[0])
                    before = re.search(r"[^\W\d_]+ $", text[max(0, start - 64):start])
                    after = re.match(r" [^\W\d_]+", text[end:end + 64])
                    out |= {(p, k, int(label)) for p in (before and before[0] + text[start:end],
                                                         after and text[start:end] + after[0]) if p}
            yield pd.DataFrame([(p, label) for p, _, label in out], columns=["phrase", "toxic"])
    return run


def learn_lexicon(labelled: DataFrame, rows: int = LEARNING_ROWS, seed: int = 3) -> Lexicon:
    """Learn from `labelled` (text, toxic). Rows with a null in either are
    ignored; without toxic examples the lexicon is empty."""
    labelled = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    labelled = labelled.cache()
    count = labelled.count()
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < min(1.0, rows / max(1, count)) * (1 << 30)
    everything, labelled = labelled, labelled.where(drawn).repartition(1 + min(rows, count) // TASK_ROWS).cache()
    words = (labelled.mapInPandas(_word_documents, "term string, toxic long, other long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic > 0 or other > 0"))
    stems = (words.withColumn("size", F.explode(F.array(*map(F.lit, STEM_LENGTHS)))).where("length(term) >= size")
             .groupBy(F.expr("concat(substring(term, 1, size), '*')").alias("term"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"),
                  F.count(F.when(F.col("toxic") > 0, 1)).alias("endings")))
    toxic_docs = labelled.where("toxic = 1").count()
    precise = f"toxic >= {max(LEAST_DOCS, LEAST_SHARE * toxic_docs)} and toxic >= {PRECISION} * (toxic + other)"
    found = (stems.where(f"endings >= {STEM_ENDINGS}").drop("endings").unionByName(words).where(precise)
             .orderBy(F.length("term"), "term").collect())  # bounded by the learning rows
    terms: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (not r.term.endswith("*"), len(r.term))):
        if not any(r.term[:n] + "*" in terms for n in STEM_LENGTHS if n < len(r.term)):
            terms[r.term] = math.log((r.toxic + 0.5) / (r.other + 0.5))
    lexicon = Lexicon(terms)
    benign = (labelled.mapInPandas(_phrases(lexicon), "phrase string, toxic int").groupBy("phrase")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
              .where(f"other >= {LEAST_DOCS} and other >= {PRECISION} * (toxic + other)"))
    lexicon = Lexicon(terms, frozenset(r.phrase for r in benign.collect()))
    levels = (labelled.select("toxic", F.round(_evidence_column(lexicon)("text"), 2).alias("level"))
              .groupBy("level").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).collect())
    labelled.unpersist()
    everything.unpersist()
    best, decision, caught, flagged = 0.0, 1.0, 0, 0
    total = sum(r.toxic for r in levels) or 1
    for r in sorted((r for r in levels if r.level > 0), key=lambda r: -r.level):
        caught, flagged = caught + r.toxic, flagged + r["all"]
        if 2 * caught / (total + flagged) >= best:
            best, decision = 2 * caught / (total + flagged), max(0.01, r.level - 0.01)
    return Lexicon(terms, lexicon.exceptions, decision)


def toxicity_score(lexicon: Lexicon, text: str = "text"):
    """A column from 0 to 1 that reaches `DECISION` at the lexicon's decision
    point. Null and empty texts score 0."""
    return 1 - F.pow(F.lit(1 - DECISION), _evidence_column(lexicon)(text) / lexicon.decision)


def held_out(doc_id: str = "doc_id"):
    """True for the third of the ids that learning must not see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def lexicon_from_labels(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from the labelled documents that aren't held out."""
    wanted = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id")).limit(LEARNING_ROWS))
    return learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id"))


def score_documents(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    lexicon = lexicon_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score(lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= DECISION).cast("int")))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """`docs` without those that score `DECISION` or more; columns stay as they are."""
    return docs.where(toxicity_score(lexicon) < DECISION)
