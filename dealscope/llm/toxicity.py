"""Toxicity of documents, scored on text that is restored from disguised spelling first.

Disguises (digits and signs for letters, stretched letters, letters set apart) are a noisy channel. A
disguised word becomes a lattice: for each character, the letters it may stand for and the price of each.
Viterbi decoding under a character language model picks the most likely word. A word of plain letters
has a lattice with one path and is taken as it is.

Which words mark toxic text is learned from labelled documents: a word or word beginning counts with its
log-odds of standing in toxic documents. A logistic function turns a document's evidence into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import stored
from dealscope.llm.words import slices, texts_of
from dealscope.session import ship_package

#: Letters that digits and signs stand for in disguised spelling.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: A star hides a letter, mostly a vowel.
HIDDEN = "aeiou"
#: Log-prices in the channel. A separator costs nothing; a sign that could be a letter is rarely superfluous.
SUBSTITUTED, GUESSED, SUPERFLUOUS, STRETCHED = -0.7, -2.0, -20.0, -0.3
#: Log-price of a word that goes on across a gap wider than others between letters set apart.
ACROSS_GAP = -4.0
#: Words are told apart by so many letters, however many signs disguise them.
LETTERS_COMPARED = 40
#: After so many signs, the decoding looks which letters are certain; all likely spellings agree on them, up to some last signs.
SIGNS_AT_ONCE, LAST_SIGNS = 64, 16
PREFIXES = (4, 5, 6)
#: Log-odds that a feature needs to count as evidence, and toxic texts that have it.
LEAST_ODDS, LEAST_TEXTS = 3.0, 4
#: Words whose evidence a Python worker remembers at a time.
WORDS_REMEMBERED = 600_000
#: Distinct words whose counts a task holds in training before it hands them on.
WORDS_COUNTED = 200_000

_OUTER = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„‘’…–—¿¡"
_NO_LETTER = "".join(c for c in _OUTER if c not in STANDS_FOR)
_STRETCH = re.compile(r"(.)\1{2,}")
#: Words between signs: between all signs, and between those that stand for no letter.
_BETWEEN_SIGNS = (re.compile(r"[^\W_]{3,}"), re.compile(rf"(?:[^\W_]|[*{re.escape(''.join(c for c in STANDS_FOR if not c.isalnum()))}]){{3,}}"))
# A separator can't stand for a letter here, so that there is one way to read a run of signs.
_APART = re.compile(r"(?<!\S)(?:[^\s._*-][\s._*-]++){3,}[^\s._*-](?=[,.;:!?]*(?!\S))")
#: White space in front of two characters that are no separators, so that no run of letters set apart goes on across it.
_BEFORE_WORD = re.compile(rb"[\x20\x09-\x0D](?=(?:[^\x20\x09-\x0D._*\x80-\xBF-][\x80-\xBF]*+){2})")
_GAP = re.compile(r"[\s._*-]+")
_RUNS = re.compile(r"(.)\1*", re.DOTALL)


def trigrams(words: dict[str, int]) -> Counter:
    """Counts of three letters in a row, from word counts; ``^^`` begins a word and ``$`` ends it."""
    found: Counter = Counter()
    for word, n in words.items():
        word = f"^^{word}$"
        for i in range(len(word) - 2):
            found[word[i : i + 3]] += n
    return found


class CharacterModel:
    """Log-probability of a letter after the two before it, smoothed by shorter contexts."""

    def __init__(self, counts: dict[str, int]) -> None:
        self.three, self.two, self.one = counts, Counter(), Counter()
        self.after_two, self.after_one, self.total = Counter(), Counter(), 0
        for gram, n in counts.items():
            self.two[gram[1:]] += n
            self.one[gram[2]] += n
            self.after_two[gram[:2]] += n
            self.after_one[gram[1]] += n
            self.total += n
        self.known: dict[str, float] = {}

    def __call__(self, gram: str) -> float:
        found = self.known.get(gram)
        if found is None:
            low = (self.one[gram[2]] + 0.1) / (self.total + 10)
            middle = (self.two[gram[1:]] + 2 * low) / (self.after_one[gram[1]] + 2)
            found = math.log((self.three.get(gram, 0) + 2 * middle) / (self.after_two[gram[:2]] + 2))
            if len(self.known) < 200_000:
                self.known[gram] = found
        return found


def _joined(text: tuple) -> str:
    """The text of a chain of pieces, each with those before it."""
    pieces = []
    while text:
        text, letters = text
        pieces.append(letters)
    return "".join(reversed(pieces))


def _certain(paths: dict[str, tuple[float, tuple]]) -> tuple[str, dict[str, tuple[float, tuple]]]:
    """The text that all paths have in common, if they do up to their last signs, and the paths without it."""
    begins, ends = [], []
    for _, text in paths.values():
        end = []
        for _ in range(LAST_SIGNS):
            text, letters = text
            end.append(letters)
        begins.append(text)
        ends.append(end)
    if any(text is not begins[0] for text in begins):
        return "", paths
    kept = {}
    for (state, (score, _)), end in zip(paths.items(), ends):
        text: tuple = ()
        for letters in reversed(end):
            text = text, letters
        kept[state] = score, text
    return _joined(begins[0]), kept


def restore(word: str, model: CharacterModel, borders: bool = False, letters_needed: float = math.inf) -> str:
    """The most likely plain spelling of a disguised word in lower case (Viterbi over its lattice).

    With ``borders``, ``word`` can be several words in a row. The spelling has a space between them, which can
    stand after any letter; a space in ``word`` is a likely border. A spelling of more than ``letters_needed`` letters may
    lack some after these.
    """
    # A text is a chain of its pieces, so that a long one is not copied at each step.
    paths: dict[str, tuple[float, tuple]] = {"^^": (0.0, ())}
    certain, n_certain = [], 0
    for at_sign, run in enumerate(_RUNS.finditer(word), 1):
        sign, n = run[1], len(run[0])
        if sign == " ":
            options = [(" ", 0.0), ("", ACROSS_GAP)]
        elif sign.isalpha():
            options = [(sign * n, 0.0)] if n < 3 else [(sign, STRETCHED), (sign * 2, STRETCHED)]
        else:
            letters, price = (HIDDEN, GUESSED) if sign == "*" else (STANDS_FOR.get(sign, ""), SUBSTITUTED)
            options = [("", SUPERFLUOUS if sign in STANDS_FOR else 0.0), *((x * k, price) for x in letters for k in range(1, min(n, 2) + 1))]
        if borders and sign != " ":
            options += [(f"{x[0]} {x[1]}", price) for x, price in options if len(x) == 2]
            options += [(x + " ", price) for x, price in options if x]
        reached: dict[str, tuple[float, tuple]] = {}
        for state, (score, text) in paths.items():
            for letters, price in options:
                total, at = score + price, state
                for letter in letters:
                    if letter != " ":
                        total += model(at + letter)
                        at = at[1] + letter
                    elif at != "^^":
                        total += model(at + "$")
                        at = "^^"
                if at not in reached or total > reached[at][0]:
                    reached[at] = total, (text, letters)
        paths = reached
        if at_sign % SIGNS_AT_ONCE == 0:
            text, paths = _certain(paths)
            certain.append(text)
            n_certain += len(text)
            if n_certain >= letters_needed:
                return "".join(certain)
    ends = ((score + (0.0 if borders and state == "^^" else model(state + "$")), state) for state, (score, _) in paths.items())
    return "".join(certain) + _joined(paths[max(ends)[1]][1])


def words_set_apart(run: str, model: CharacterModel) -> list[str]:
    """The words of a run of letters set apart, like ``y o u  t h e r e``."""
    gaps = _GAP.findall(run)
    narrow = min(map(len, gaps), default=0)
    return restore(_GAP.sub(lambda gap: " " * (len(gap[0]) > narrow), run.lower()), model, borders=True).split()


def plain_word(word: str) -> str | None:
    """The letters of a plain word in lower case, which are its only spelling; None for any other run of characters."""
    inner = word.strip(_NO_LETTER)
    if inner.isalpha() and (lower := inner.lower()).isalpha() and not _STRETCH.search(lower):
        return lower
    return None


def spellings(word: str, model: CharacterModel) -> Iterator[str]:
    """Restored spellings of a run of characters without white space: as a plain word, and as a disguised one."""
    # Three of a letter are as good as any more.
    word = _STRETCH.sub(r"\1\1\1", word.lower())
    inner = word.strip(_OUTER)
    plain = inner.isalpha() and not _STRETCH.search(inner)
    if plain:
        yield inner
    # A sign right before or after the letters may be one of them.
    at, near = word.find(inner), 1 if plain else 2
    around = word[max(0, at - near) : at + len(inner) + near].strip(_NO_LETTER)
    if len(around) >= 3 and not (plain and around == inner) and any(map(str.isalpha, around)):
        yield restore(around, model, letters_needed=LETTERS_COMPARED)[:LETTERS_COMPARED]


def words_between_signs(word: str) -> list[set[str]]:
    """Distinct words between the signs inside a run of characters without white space, by each way to part it."""
    if word.strip(_OUTER).isalnum():
        return []
    return [set(pattern.findall(word.lower())) for pattern in _BETWEEN_SIGNS]


def features(spelling: str) -> list[str]:
    """The word as a whole and its beginnings, which stand for all words with one stem."""
    return [spelling + "$", *(spelling[:n] for n in PREFIXES if len(spelling) >= n)] if len(spelling) >= 3 else []


@dataclass
class ToxicityModel:
    """Letter statistics, evidence by feature, and the logistic function of a document's total evidence."""

    letters: CharacterModel
    evidence: dict[str, float] = field(default_factory=dict)
    offset: float = -3.0
    slope: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # All features of a word begin with its first three letters, and few words begin like one that is evidence.
        self.beginnings = {feature[:3] for feature in self.evidence}

    def _spelling(self, spelling: str) -> float:
        """Evidence of a restored word."""
        if spelling[:3] not in self.beginnings:
            return 0.0
        return max((self.evidence.get(f, 0.0) for f in features(spelling)), default=0.0)

    def _word(self, word: str) -> float:
        return max(map(self._spelling, spellings(word, self.letters)), default=0.0)

    def _run(self, run: str) -> float:
        """Evidence of a run without white space: as one word, or of all words between its signs."""
        if plain := plain_word(run):
            return max(self._spelling(plain), 0.0)
        return max(self._word(run), *(sum(map(self._word, words)) for words in words_between_signs(run)), 0.0)

    def _set_apart(self, run: str) -> float:
        """Evidence of all words in a run of letters set apart."""
        joined = _GAP.sub("", run)
        if not any(map(str.isalpha, joined)):
            return 0.0
        words = words_set_apart(run, self.letters)
        # A rare word may have been cut in two.
        found = {word: max(self._word(word), self._word(word + after)) for word, after in zip(words, [*words[1:], ""])}
        return max(sum(found.values()), *(self._word(joined[i:]) for i in range(min(3, len(joined)))))

    def total(self, text: bytes) -> float:
        """Evidence of the distinct words of the whole text, letters set apart joined."""
        seen, total, known = set(), 0.0, self.known
        for part in slices(text, border=_BEFORE_WORD):
            part = part.decode()
            for run in set(_APART.findall(part)) - seen:
                seen.add(run)
                total += self._set_apart(run)
            words = set(part.split())
            if len(known) > WORDS_REMEMBERED:
                known.clear()
            for word in words:
                value = known.get(word)
                if value is None:
                    value = known[word] = self._run(word)
                if value and word not in seen:
                    seen.add(word)
                    total += value
        return total

    def score(self, text: bytes) -> float:
        return 1 / (1 + math.exp(-min(self.offset + self.slope * min(self.total(text), 50.0), 30.0)))


def fit_score(totals: DataFrame, shrinkage: float = 1e-4) -> tuple[float, float]:
    """Offset and slope of the logistic function, by Newton's method over all rows of ``total``, ``toxic`` and their count ``n``."""
    x, found = F.least("total", F.lit(50.0)), np.zeros(2)
    mean = lambda value: F.sum(value * F.col("n")) / F.sum("n")
    for _ in range(30):
        share = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), float(found[0]) + float(found[1]) * x))))
        error, bend = share - F.col("toxic"), share * (1 - share)
        sums = np.array(totals.agg(*map(mean, (error, error * x, bend, bend * x, bend * x * x))).first())
        step = np.linalg.solve(sums[[2, 3, 3, 4]].reshape(2, 2) + shrinkage * np.eye(2), sums[:2] + shrinkage * found)
        found = found - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0]), float(found[1])


def train_toxicity_model(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from every labelled document.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values don't count, and 1 wins where an id has both).
    Executors reduce the texts to counts; the driver gets those of three letters in a row, the words that are evidence,
    and a few sums for each step of the fit. Without toxic examples, nothing scores as toxic.
    """
    ship_package(spark)
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = documents.select("doc_id", "text").where("text is not null")
    # Labels grow with the texts, so that they can be too many to send to every executor.
    labelled = stored(spark, texts.join(labels.hint("merge"), "doc_id").select("text", "toxic"), "toxicity-labelled")
    by_class = lambda rows: {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    sizes, n_labels = by_class(labelled), by_class(labels)
    if not sizes.get(1):
        return ToxicityModel(CharacterModel({}))

    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = Counter(), Counter()

        def add_letters() -> None:
            plain: Counter = Counter()
            for word, n in words.items():
                if (inner := word.strip(_OUTER)).isalpha():
                    plain[inner] += n
            found.update(trigrams(plain))
            words.clear()

        for batch in batches:
            for text in texts_of(batch["text"]):
                words.update(text.decode().lower().split())
                if len(words) > WORDS_COUNTED:
                    add_letters()
        add_letters()
        yield pa.RecordBatch.from_pydict({"gram": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    grams = labelled.mapInArrow(count_letters, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    letters = CharacterModel({row["gram"]: row["n"] for row in grams.collect()})

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = (Counter(), Counter()), {}

        def counted() -> pa.RecordBatch:
            names = list(counts[0].keys() | counts[1].keys())
            columns = {name: pa.array([c[x] for x in names], pa.int64()) for name, c in zip(("clean", "toxic"), counts)}
            return pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()), **columns})

        for batch in batches:
            for text, toxic in zip(texts_of(batch["text"]), batch["toxic"].to_pylist()):
                found = set()
                for word in set(text.decode().split()):
                    if word not in known:
                        if plain := plain_word(word):
                            known[word] = features(plain)
                        else:
                            parts = {word}.union(*words_between_signs(word))
                            known[word] = tuple({f for part in parts for s in spellings(part, letters) for f in features(s)})
                    found.update(known[word])
                counts[toxic].update(found)
                if len(known) > WORDS_COUNTED:
                    yield counted()
                    for held in (*counts, known):
                        held.clear()
        yield counted()

    n_toxic, n_clean = sizes[1], sizes.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    # How unlikely it is that a feature without meaning stands in toxic texts that often (a bound on the tail).
    base, share = n_toxic / (n_toxic + n_clean), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = (F.col("toxic") + F.col("clean")) * (
        share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / max(1 - base, 1e-9))).otherwise(0.0)
    )
    counted = labelled.mapInArrow(count_features, "feature string, clean long, toxic long").groupBy("feature")
    # Features that toxic texts lack are no evidence.
    common = stored(
        spark,
        counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_TEXTS),
        "toxicity-features",
    )
    # The more features there are, the more surprising one must be, or chance alone would find some.
    telling = common.where((odds > LEAST_ODDS) & (surprise > math.log(common.count() + 1) + 2)).select("feature", odds.alias("odds"))
    model = ToxicityModel(letters, {row["feature"]: row["odds"] for row in telling.collect()})
    shared = spark.sparkContext.broadcast(model)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shared.value.total(t) for t in texts_of(batch["text"])], pa.float64())
            yield pa.RecordBatch.from_arrays([found, batch["toxic"]], ["total", "toxic"])

    found = labelled.mapInArrow(totals, "total double, toxic int").groupBy("total", "toxic").agg(F.count(F.lit(1)).alias("n"))
    # Each class weighs as much as among all labels, also those of ids without text or with several.
    weight = F.when(F.col("toxic") == 1, n_labels[1] / n_toxic).otherwise(n_labels.get(0, 0) / max(n_clean, 1))
    found = found.withColumn("n", F.col("n") * weight)
    model.offset, model.slope = fit_score(stored(spark, found, "toxicity-totals"))
    return model


def score_toxicity(spark: SparkSession, documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text: ``doc_id`` and ``score`` (0 to 1), a row per input row.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A null text scores as an empty one,
    which has no evidence. Rows are scored where they are read, without a shuffle.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shared.value.score(t) for t in texts_of(batch["text"])], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(spark: SparkSession, documents: DataFrame, model: ToxicityModel, toxic_from: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text scores below ``toxic_from``, with all their columns."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t) < toxic_from for t in texts_of(batch["text"])], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
