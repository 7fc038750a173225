"""Find secrets in texts and remove false positives with a random forest.

Long runs of key characters are candidates, and so is whatever follows a word that announces
a secret, as in ``password = ...``.  Each is measured by its length, its changes
between kinds of characters, how much of it common words and syllables cover, the path it
was found under, and the word and the signs before it.  A forest trained on labelled findings decides.
Everything runs as built-in functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.components import saved

#: The forest learns from at most this many findings of each label, chosen by a hash.
MAX_FINDINGS = 20_000
TREES, DEPTH, SEED = 20, 6, 7

_KEY = "A-Za-z0-9_+/-"
# Words that announce a secret, and path names under which examples are kept.
_ANNOUNCING = "password|passwd|pwd|pass|passphrase|token|secret|key|auth|bearer|credential|credentials"
_EXAMPLES = r"(?i)(test|example|sample|fixture|mock|demo)"
_SIGN = r"(?:=>|:=|[=:])"
_QUOTE = "[\"'`]"
# After an announcing word: all up to the closing quote, or else up to white space.
_VALUE = rf"(?<={_QUOTE})[^\"'`\r\n]++(?={_QUOTE})|[^\s\"'`]*[^\s\"'`.,;:)\]}}>]"
# Groups: the word before, then what is between and the value, after an announcing word (2, 3) or any other (4, 5).
_CANDIDATE = (
    rf"(?:\G|(?<![{_KEY}]))([{_KEY}]{{0,40}}+)(?:"
    rf"(?<=(?i:{_ANNOUNCING}))({_QUOTE}?\s{{0,9}}+{_SIGN}\s{{0,9}}+{_QUOTE}?+|\s{{1,9}}+{_QUOTE}?+)"
    rf"(?![{_KEY}]{{0,40}}(?i:{_ANNOUNCING})(?![{_KEY}]))({_VALUE})"
    rf"|([^{_KEY}]{{1,6}}+)([{_KEY}]{{16,}}+))"
)
# Marks that enclose a candidate and part its columns while a text is cut up.
_BEGIN, _PART = "\x01", "\x02"
# Common words and syllables of English, French, German and Spanish.
_SYLLABLES = (
    "tion the and ing ent ion her for tha nth int ere ter est ers ati hat ate all eth hes ver his ith oth res ont "
    "ment que les eau eux aux elle ait our ais sch ein ich und der die che gen ung ber heit keit lich "
    "cion ado los que aci ara con mente dos esta"
).split()
# Public formats of keys, by the marks their issuers give them, and digests of fixed lengths after an announcing word.
_KEY_FORMATS = (
    "AKIA[0-9A-Z]{16}", "ASIA[0-9A-Z]{16}", "gh[pousr]_[0-9A-Za-z]{36}", "glpat-[0-9A-Za-z_-]{20}", "xox[abprs]-[0-9A-Za-z-]{10,}",
    "AIza[0-9A-Za-z_-]{35}", "sk_live_[0-9A-Za-z]{24,}", "npm_[0-9A-Za-z]{36}", "eyJ[0-9A-Za-z_-]{10,}[.]eyJ.*",
)
_RANDOM = "(?=[a-z]*[0-9])(?=[0-9]*[a-z])[0-9a-z]{16,}"
_WORD = "([A-Z]?[a-z]+|[A-Z]+)"
MEASURES = ("length", "changes", "digits", "upper", "variety", "covered", "announced", "assigned", "example_path")


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: key, ``start`` (code points, from 0), ``before``, ``between``, ``secret``, ``path``.

    ``before`` is the word before the candidate and ``between`` what stands between them.  Every
    occurrence has its own row.  A null or empty text has none.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), docs[path].cast("string").alias("path"))
    padded = F.concat(F.lit(" "), F.translate("text", _BEGIN + _PART, "  "))
    marked = F.regexp_replace(padded, _CANDIDATE, f"{_BEGIN}$1{_PART}$2$4{_PART}$3$5{_PART}")

    def cut(pieces: Column) -> Column:
        # The first piece is the text before all candidates; each other one is a candidate with the text after it.
        # A piece begins where the one before ends; three marks in each, and the blank put before the text, don't count.
        begins = F.aggregate(
            F.transform(pieces, lambda piece: F.length(piece) - 3),
            F.array(F.lit(2)),
            lambda done, length: F.concat(done, F.array(F.element_at(done, -1) + length)),
        )
        placed = F.zip_with(pieces, begins, lambda piece, begin: F.struct(F.split(piece, _PART).alias("part"), begin.alias("begin")))
        return F.slice(placed, 2, F.size(pieces) - 1)

    # As a lambda's argument, the marked text is made once.
    found = F.transform(F.array(F.split(marked, _BEGIN)), cut)[0]
    placed = rows.select("key", "path", F.explode(found).alias("found"))
    before, between, secret = (F.col("found.part")[i] for i in range(3))
    return placed.select(
        F.col("key").alias(key),
        (F.col("found.begin") + F.length(before) + F.length(between)).alias("start"),
        before.alias("before"),
        between.alias("between"),
        secret.alias("secret"),
        "path",
    )


def _share(pattern: str) -> Column:
    """The part of a candidate that a pattern matches."""
    return 1 - F.length(F.regexp_replace("secret", pattern, "")) / F.length("secret")


def measured(candidates: DataFrame) -> DataFrame:
    """Candidates with the measures that the forest reads; a null text, word or path measures as empty."""
    classes = F.col("secret")
    for pattern, mark in (("[a-z]+", "a"), ("[A-Z]+", "B"), ("[0-9]+", "1")):
        classes = F.regexp_replace(classes, pattern, mark)
    columns = {
        "length": F.least(F.length("secret"), F.lit(200)),
        "changes": F.length(classes) / F.length("secret"),
        "digits": _share("[0-9]+"),
        "upper": _share("[A-Z]+"),
        "variety": F.size(F.array_distinct(F.split("secret", ""))) / F.least(F.length("secret"), F.lit(64)),
        "covered": _share("(?i)" + "|".join(_SYLLABLES)),
        "announced": F.col("before").rlike(f"(?i)({_ANNOUNCING})$"),
        "assigned": F.col("between").rlike(_SIGN),
        "example_path": F.col("path").rlike(_EXAMPLES),
    }
    return candidates.withColumns({f"m_{name}": F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in columns.items()})


def label_findings(candidates: DataFrame) -> DataFrame:
    """Candidates with ``is_secret``: true or false where the finding itself leaves no doubt, else null.

    Secrets are keys in a public format, and long mixtures of letters and digits that are
    assigned to an announcing word.  Harmless are card numbers, and plain words unless they are
    assigned, as in "password = sunshine".
    """
    assigned = F.col("before").rlike(f"(?i)({_ANNOUNCING})$") & F.col("between").rlike(_SIGN)
    is_secret = F.upper("secret").rlike(f"^({'|'.join(_KEY_FORMATS).upper()})$") | (assigned & F.lower("secret").rlike(f"^{_RANDOM}$"))
    is_word = F.col("secret").rlike(f"^{_WORD}([-_/+]{_WORD})*$") & ~F.col("between").rlike(_SIGN)
    is_card = F.col("secret").rlike("^[0-9]{13,19}$") & F.expr("luhn_check(secret)")
    return candidates.withColumn("is_secret", F.when(is_secret, True).when(is_word | is_card, False))


def train_forest(findings: DataFrame) -> PipelineModel:
    """Fit on labelled findings: columns secret, before, between, path and is_secret.

    Null labels are left out; both labels must occur.
    """
    known = findings.where("is_secret IS NOT NULL").withColumn("label", F.col("is_secret").cast("double"))
    some = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("secret", "before"), "secret").limit(MAX_FINDINGS)
        for label in (0.0, 1.0)
    ]
    sample = some[0].unionByName(some[1])
    # Secrets are rare among candidates: both labels weigh the same.
    count = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    sample = sample.withColumn("weight", F.when(F.col("label") == 1, 1.0 / count.get(1.0, 1)).otherwise(1.0 / count.get(0.0, 1)) * 10_000)
    forest = RandomForestClassifier(weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=SEED, probabilityCol="chances", rawPredictionCol="votes")
    assembler = VectorAssembler(inputCols=[f"m_{name}" for name in MEASURES], outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(measured(sample))


def judge(candidates: DataFrame, forest: PipelineModel) -> DataFrame:
    """The candidates that the forest takes for secrets, with its ``probability``."""
    judged = forest.transform(measured(candidates)).where("prediction = 1")
    return judged.select(*candidates.columns, vector_to_array("chances")[1].alias("probability"))


def find_secrets(docs: DataFrame, forest: PipelineModel, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """The secrets of texts: their candidates that the forest takes for secrets."""
    return judge(find_candidates(docs, key, text, path), forest)


def scan_secrets(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """The secrets of texts, by a forest trained on those of their own findings that are beyond doubt.

    One row per secret, as :func:`find_candidates` gives them, with its ``probability``.  Where
    the texts lack certain secrets or certain false findings, nothing can be learnt: the certain
    secrets are then the result, with probability 1.  An empty table has none.
    """
    findings = saved(spark, label_findings(find_candidates(docs, key, text, path)), "findings")
    if findings.where("is_secret IS NOT NULL").select("is_secret").distinct().count() < 2:
        return findings.where("is_secret").drop("is_secret").withColumn("probability", F.lit(1.0))
    return judge(findings.drop("is_secret"), train_forest(findings))
