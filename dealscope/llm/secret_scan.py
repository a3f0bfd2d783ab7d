"""Secrets in documents: candidate strings, judged by a random forest, in DataFrame functions only.

A pattern finds strings that could be keys, tokens or passwords. Most false findings look alike: phone and
card numbers, long words, identifiers. A forest trained on labelled findings tells them apart by a
finding's length, its changes between kinds of characters, how much of it is made of words of the corpus, its
path, and the words around it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.tables import stored

#: Names that values are given to: "pass" and "auth" are words of their own there, not parts of "compass" or "author".
_NAME = (
    r"(?:(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?)"
    r"|(?<![A-Za-z])(?i:pass|auth)|(?<=[a-z])(?:Pass|Auth))(?:[_-][A-Za-z0-9_-]{0,20})?"
)
#: What stands between the name and its value, but for a quote in front of the value; columns of settings have many blanks.
_BLANKS = r"(?:\s{0,3}|[ \t]{4,24})"
_GIVEN = _NAME + rf"[\"']?{_BLANKS}(?:[:=]?=|:|=>){_BLANKS}"
#: A value without quotes ends at white space, at the next parameter of a URL, and before closing punctuation.
_BARE = r"(?:[^\s&,;.)\]}>\"'`]++|[&,;.)\]}>\"'`]++(?<!&(?=[\w.-]{1,40}=))(?=[^\s&,;.)\]}>\"'`]))++"
#: Values given to a credential's name, whatever their length and signs. The first look back is short, as it is made everywhere.
ASSIGNED_VALUE = (
    rf"(?<=[=:>\s\"'])(?<=[=:>]{_BLANKS}[\"']?)(?:(?<={_GIVEN}\")[^\"\n]+(?=\")|(?<={_GIVEN}')[^'\n]+(?=')"
    rf"|(?<={_GIVEN}[\"']?)(?![=:>\s\"']){_BARE})"
)
#: The password in a URL, up to the last @ before its path.
URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,255}:)[^\s/]+(?=@)"
#: Strings of 8 characters or more with a digit, or of 16 or more.
KEY_LIKE = r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]{0,64}[0-9])[A-Za-z0-9+/_-]{8,}|[A-Za-z0-9+/_-]{16,})"
CANDIDATE = f"(?:{ASSIGNED_VALUE}|{URL_PASSWORD}|{KEY_LIKE})"
#: Marks to fill in and names of variables stand for a value, and so do calls and words of code outside quotes.
PLACEHOLDER = r"^(?:\$[({].*|\$[A-Z_][A-Z0-9_]*|<[A-Za-z][A-Za-z _-]*>?|\{\{.*|%[A-Z_]+%|%s)$"
CODE = r"^(?:[A-Za-z_][A-Za-z0-9_.]*[(\[].*|(?:self|this|os|process|config|settings)\..*|(?i:none|null|nil|true|false|str|string|undefined))$"
CONTEXT_CHARS = 40
CREDENTIAL_WORD = r"(?i)(?:pass(?:word|wd)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth|credential)"
#: Paths whose files hold made-up values more often than real ones.
SAMPLE_PATH = r"(?i)test|example|sample|mock|fixture|demo|docs?/"
#: Formats that providers give to their keys.
PROVIDER_KEY = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|xox[abpr]-[A-Za-z0-9-]{16,}|AIza[A-Za-z0-9_-]{35})$"
DICTIONARY_COUNT = 20
FEATURES = [
    "length", "runs", "runs_by_length", "digits", "upper", "word_coverage", "sample_path", "assigned", "credential_before", "quoted",
    "reference",
]
REDACTED = "[secret]"


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every candidate string: ``key`` of its row, ``doc_id``, ``source``, ``place`` (from 0), ``start``, ``found``, ``before``, ``after``."""
    found, between = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.split("text", CANDIDATE, -1)
    rows = documents.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "source", _row_key().alias("key"), F.monotonically_increasing_id().alias("row"), found.alias("all"), between.alias("between")
    )
    # Each string is taken out with what is near it, so that no row of a finding holds the rest of the text.
    near = F.transform("all", lambda x, i: F.struct(
        x.alias("found"),
        F.right(F.get("between", i), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get("between", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        F.char_length(F.get("between", i)).alias("gap"),
    ))
    each = rows.select("key", "doc_id", "source", "row", F.posexplode(near).alias("place", "near")).select("*", "near.*")
    upto = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("found")
    start = F.sum(F.col("gap") + length).over(upto) - length
    return each.select("key", "doc_id", "source", "place", "found", start.cast("int").alias("start"), "before", "after")


def _word_coverage(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Share of each found string's characters that are words of the corpus (three letters or more)."""
    words = documents.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") >= 3)
    known = words.groupBy(F.xxhash64("word").alias("known")).count().where(F.col("count") >= DICTIONARY_COUNT)
    parts = findings.select("found").distinct().select("found", F.explode(F.split(F.lower("found"), "[^a-z]+")).alias("part"))
    hits = parts.where(F.length("part") >= 3).join(known, F.xxhash64("part") == F.col("known"))
    return hits.groupBy("found").agg((F.sum(F.length("part")) / F.length("found")).alias("word_coverage"))


def describe_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the features of each finding."""
    count = lambda pattern: F.regexp_count("found", F.lit(pattern)).cast("double")
    flag = lambda column: F.coalesce(column, F.lit(False)).cast("double")
    length, runs = F.length("found").cast("double"), count("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
    coverage = _word_coverage(documents, findings).withColumnRenamed("found", "covered")
    described = findings.join(coverage, F.col("found") == F.col("covered"), "left").drop("covered")
    quoted = flag(F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']"))
    return described.withColumns({
        "length": length, "runs": runs, "runs_by_length": runs / length, "digits": count("[0-9]") / length, "upper": count("[A-Z]") / length,
        "word_coverage": F.coalesce("word_coverage", F.lit(0.0)),
        "sample_path": flag(F.col("source").rlike(SAMPLE_PATH)),
        "assigned": flag(F.col("before").rlike(r"(?:[=:]|=>)\s*[\"']?$")),
        "credential_before": flag(F.col("before").rlike(CREDENTIAL_WORD + r"\S*\s*(?:=>|[=:]{0,2})\s*[\"']?$|://[^\s/:@]*:$")),
        "quoted": quoted,
        "reference": flag(F.col("found").rlike(PLACEHOLDER) | ((quoted == 0) & F.col("found").rlike(CODE))),
    })


def label_clear_cases(findings: DataFrame) -> DataFrame:
    """Add ``label`` where the form of a finding leaves no doubt, else null.

    1 for keys in a provider's format, and for values given to a credential's name. 0 for mere numbers, like those of
    phones and cards, for mere words, and for references to a value. A number given to a credential's name can be
    either, and so can a quoted common word; an unquoted one is prose.
    """
    given, number, word = (F.col("assigned") == 1) & (F.col("credential_before") == 1), r"^[0-9+/_-]+$", r"^[A-Za-z]?[a-z]+$"
    common = F.col("found").rlike(word) & (F.col("word_coverage") == 1)
    doubtful = F.col("found").rlike(number) | common | (F.col("reference") == 1)
    secret = F.col("found").rlike(PROVIDER_KEY) | (given & ~doubtful)
    harmless = (F.col("reference") == 1) | (~given & F.col("found").rlike(f"{number}|{word}")) | (given & common & (F.col("quoted") == 0))
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def scan_secrets(
    spark: SparkSession, documents: DataFrame, labelled: DataFrame | None = None, training_findings: int = 20_000, trees: int = 20
) -> DataFrame:
    """Judge every candidate string of every whole text.

    ``documents`` has ``doc_id``, ``text`` and ``source`` (the path or origin); other columns are ignored. ``labelled`` has
    reviewed findings: ``found``, ``before``, ``after``, ``source`` and ``label`` (1 for a secret). Without it, the forest
    learns from the findings whose form leaves no doubt. It is trained on about
    ``training_findings`` of them, up to half of them secrets.

    Returns a row per candidate: ``key`` (of the row it is in), ``doc_id``, ``place`` and ``start`` (its number and first
    character in the text, from 0), ``found``, ``score`` and ``is_secret`` (a score of 0.5 or more). Null and empty texts
    have no candidates; repeated rows have their own. If all labels are equal, all findings get that label.
    """
    documents = documents.select("doc_id", "source", "text")
    findings = stored(spark, describe_findings(documents, find_candidates(documents)), "secret-findings")
    examples = label_clear_cases(findings) if labelled is None else describe_findings(documents, labelled)
    # Copies of a finding are one example that counts as often as they occur.
    examples = examples.where("label is not null").groupBy(*FEATURES, "label", F.xxhash64("found", "before", "after").alias("draw"))
    examples = stored(spark, examples.agg(F.count(F.lit(1)).alias("copies")), "secret-examples")
    sizes = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    # Each label has its own rate, as secrets can be far rarer than harmless findings, and gets its weight back by it.
    chance = F.lit(1.0)
    for label, size in sizes.items():
        chance = F.when(F.col("label") == label, min(1.0, training_findings / 2 / size)).otherwise(chance)
    sample = examples.withColumn("chance", chance).where(F.pmod("draw", F.lit(1_000_003)) / 1_000_003 < F.col("chance"))
    sample = sample.withColumn("weight", F.col("copies") / F.col("chance"))
    drawn = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(drawn) < 2:
        judged = findings.withColumn("score", F.lit(drawn[0] if drawn else 0.0))
    else:
        # A fixed order, so that runs over the same findings grow the same trees.
        sample = sample.coalesce(1).sortWithinPartitions("draw")
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=6, seed=11).fit(vectors.transform(sample))
        judged = forest.transform(vectors.transform(findings)).withColumn("score", vector_to_array("probability")[1])
    return judged.select("key", "doc_id", "place", "start", "found", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace the secrets of ``scan_secrets`` in the texts; rows and columns stay as they are otherwise.

    Only texts with candidates are joined with findings. ``n_chars`` follows the new text where the column exists.
    """
    # For each row with a secret, whether each of its candidates is one, in order.
    judged = F.sort_array(F.collect_set(F.struct("place", "is_secret")))
    secrets = findings.groupBy("key").agg(judged.alias("judged"), F.max("is_secret").alias("any")).where("any")
    secrets = secrets.select("key", F.transform("judged", lambda x: x["is_secret"]).alias("judged"))
    has_candidates = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    # The columns of the documents are kept apart, as they may have any name.
    rows = documents.where(has_candidates).select(F.struct("*").alias("row"), _row_key().alias("in_row"))
    text = F.col("row.text")
    found = F.zip_with(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), "judged", lambda x, secret: F.when(secret, F.lit(REDACTED)).otherwise(x))
    pieces = F.zip_with(F.split(text, CANDIDATE, -1), found, lambda between, x: F.concat(between, F.coalesce(x, F.lit(""))))
    cleaned = F.when(F.col("judged").isNotNull(), F.array_join(pieces, "")).otherwise(text)
    touched = rows.join(secrets, F.col("in_row") == F.col("key"), "left").select("row", "judged", cleaned.alias("cleaned"))
    changed = {"text": F.col("cleaned")}
    if "n_chars" in documents.columns:
        length = F.when(F.col("judged").isNotNull(), F.char_length("cleaned")).otherwise(F.col("row.n_chars"))
        changed["n_chars"] = length.cast(documents.schema["n_chars"].dataType)
    columns = [changed.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns]
    return documents.where(~has_candidates).unionByName(touched.select(*columns))
