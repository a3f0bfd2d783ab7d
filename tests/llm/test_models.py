"""Trained models on held-out rows. All texts, insults and credentials here are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealscope.llm import language, pseudo_likelihood, secret_scan, toxicity
from dealscope.llm.words import SLICE_BYTES

SYLLABLES = {"en": "th er on an re he in ed nd ha".split(), "fr": "eau oi ou ai é ê tre ment que ch".split(), "de": "sch ein ung ver ü ß keit lich pf ge".split()}
INSULTS = ["grumblehead", "snotwaffle", "dungmuncher"]


def _text(draw, lang, n):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def languages():
    draw = random.Random(1)
    return [(i, _text(draw, lang, draw.randrange(5, 80)), lang, "s") for i, lang in enumerate(draw.choice("en fr de".split()) for _ in range(400))]


def test_languages_of_held_out_texts(spark, documents, languages):
    model = language.train_language_model(spark, documents(languages[:250] + [(None, "th", None, "s"), (900, None, "en", "s")]))
    odd = [(1000, None, "en", "s"), (1001, " 12 !?", "en", "s"), (1002, "", "en", "s"), (None, "thth onan", "en", "s")]
    got = {r.doc_id: r for r in language.identify_languages(spark, documents(languages[250:] + odd), model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang, _ in languages[250:]]
    assert sum(right) >= 0.98 * len(right)
    assert {got[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_no_labelled_language(spark, documents):
    model = language.train_language_model(spark, documents([]))
    assert [r.lang_pred for r in language.identify_languages(spark, documents([(1, "abc", None, "s")]), model).collect()] == ["und"]


@pytest.fixture(scope="module")
def insulted():
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(500):
        text, toxic = _text(draw, "en", draw.randrange(20, 90)).split(), int(i % 4 == 0)
        for insult in draw.sample(INSULTS, 2) * toxic:
            text.insert(draw.randrange(len(text)), insult)
        rows.append((i, " ".join(text), "en", "s"))
        labels.append((i, toxic))
    return rows, labels


def test_toxicity_of_held_out_and_disguised_texts(spark, documents, insulted):
    rows, labels = insulted
    table = spark.createDataFrame(labels[:350] + [(351, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(spark, documents(rows), table)
    plain = " ".join(rows[1][1].split()[:30])
    disguised = ["gr0mbl3head gr*mblehead", "sn0tw@ffle snotwaaaaaffle", "d u n g m u n c h e r s n o t w a f f l e", "s-n-o-t-w-a-f-f-l-e dungmunch3r"]
    extra = [(1000 + i, f"{plain} {d}", "en", "s") for i, d in enumerate(disguised)] + [(1100, plain, "en", "s"), (1101, None, "en", "s"), (1102, "", "en", "s")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, documents(rows[350:] + extra), model).collect()}
    assert [int(got[i] >= 0.5) for i, _ in labels[350:]] == [toxic for _, toxic in labels[350:]]
    assert min(got[1001], got[1002], got[1003]) >= 0.5
    assert max(got[1100], got[1101], got[1102]) < 0.5
    kept = toxicity.drop_toxic(spark, documents(rows[350:]), model)
    assert {r.doc_id for r in kept.collect()} == {i for i, toxic in labels[350:] if not toxic}


def test_toxicity_is_learned_from_every_labelled_text(spark, documents):
    # Made-up texts.
    rows = [(i, "grumblehead" if i < 2600 else "paper", "en", "s") for i in range(8000)]
    table = spark.createDataFrame([(i, int(i < 2600)) for i in range(8000)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(spark, documents(rows), table)
    assert (model.letters.three["^^g"], model.letters.three["^^p"]) == (2600, 5400)
    assert math.isclose(model.evidence["grumblehead$"], math.log(2600.5 / 2601 / (0.5 / 5401)))


def test_without_toxic_examples_nothing_is_toxic(spark, documents):
    model = toxicity.train_toxicity_model(spark, documents([(1, "a b", "en", "s")]), spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(spark, documents([(1, "a b", "en", "s")]), model).first().score < 0.5


def test_restoring_words():
    letters = toxicity.CharacterModel(toxicity.trigrams({"idiot": 50, "paper": 50, "letter": 50}))
    assert [toxicity.restore(w, letters) for w in ("1d10t", "p@p3r", "l3tt3r", "i.d.i.o.t", "idiooot")] == ["idiot", "paper", "letter", "idiot", "idiot"]


def test_insults_anywhere_in_letters_set_apart():
    # Made-up texts.
    words = "you are really there the paper letter such with stupid idiot big guy".split()
    letters = toxicity.CharacterModel(toxicity.trigrams(dict.fromkeys(words, 50)))
    model = toxicity.ToxicityModel(letters, {"idiot$": 5.0, "stupid$": 4.0})
    assert toxicity.words_set_apart("b i g g u y", letters) == ["big", "guy"]
    texts = {"y o u i d i o t": 5, "s t u p i d i d i o t": 9, "y o u  a r e  r e a l l y  s t u p 1 d": 4, "y-o-u-a-r-e-t-h-e-r-e": 0, "1 2 3 4 5": 0}
    assert {text: model.total(text.encode()) for text in texts} == texts
    assert model.total(b"y o u a r e " * 20_000 + b"i d i o t") == 5


def test_insults_between_signs_and_in_long_runs():
    # Made-up texts.
    letters = toxicity.CharacterModel(toxicity.trigrams({"idiot": 50, "stupid": 50, "you": 50, "paper": 50}))
    model = toxicity.ToxicityModel(letters, {"idiot$": 5.0, "stupid$": 4.0})
    texts = {
        "you—idiot": 5, "you/idiot": 5, "you/1d10t!": 5, "you,st*pid": 4, "idiot-stupid-idiot": 9, f"idi{'o' * 60}t": 5,
        "-".join(["paper"] * 30 + ["idiot"]): 5, "you/paper": 0, "idiot.": 5, "—": 0, "a" * 90 + "1": 0,
    }
    assert {text: model.total(text.encode()) for text in texts} == texts


def test_insults_however_wide_the_gaps_and_wherever_a_text_is_read_in_parts():
    # Made-up texts.
    letters = toxicity.CharacterModel(toxicity.trigrams({"idiot": 50, "stupid": 50, "you": 50, "paper": 50}))
    model = toxicity.ToxicityModel(letters, {"idiot$": 5.0, "stupid$": 4.0})
    assert model.total(b"i    d    i    o    t") == 5
    assert model.total(("i" + "#~^&" * 12 + "d1ot").encode()) == 5
    for before in range(SLICE_BYTES - 12, SLICE_BYTES + 2):
        assert model.total(b"paper " * (before // 6) + b" " * (before % 6) + b"i d i o t paper") == 5


def test_restored_word_is_the_likeliest_of_all_spellings():
    letters = toxicity.CharacterModel(toxicity.trigrams({"idiot": 50, "silly": 30, "paper": 50, "best": 40, "gate": 20}))
    for word in ("1d10t", "p@p3r", "$1lly", "6a7e", "b*st", "8e5+", "x9q"):
        options = []
        for sign in word:
            if sign.isalpha():
                options.append([(sign, 0.0)])
            elif sign == "*":
                options.append([("", 0.0), *((x, toxicity.GUESSED) for x in toxicity.HIDDEN)])
            else:
                options.append([("", toxicity.SUPERFLUOUS), *((x, toxicity.SUBSTITUTED) for x in toxicity.STANDS_FOR[sign])])
        scores = {}
        for chosen in itertools.product(*options):
            spelling = "".join(x for x, _ in chosen)
            padded = f"^^{spelling}$"
            likely = sum(letters(padded[i : i + 3]) for i in range(len(padded) - 2))
            scores[spelling] = max(scores.get(spelling, -math.inf), likely + sum(price for _, price in chosen))
        assert toxicity.restore(word, letters) == max(scores, key=scores.get)


def test_plain_words_are_taken_as_they_are(monkeypatch):
    letters = toxicity.CharacterModel(toxicity.trigrams({"idiot": 5, "stupid": 5, "étrange": 3}))
    model = toxicity.ToxicityModel(letters, {"idiot$": 5.0, "stup": 4.0, "étra": 2.0})
    for word in ("idiot", "IDIOT,", "«Stupidly»,", "Étrange.", "it", "fine"):
        assert [toxicity.plain_word(word)] == list(toxicity.spellings(word, letters))
    assert all(toxicity.plain_word(word) is None for word in ("idiot!", "1diot", "idiiiot", "a-b", "...", ""))
    monkeypatch.setattr(toxicity, "spellings", None)
    assert model.total("What an IDIOT, «stupidly» étrange it is.".encode()) == 11.0


def test_text_in_order_is_likelier_than_shuffled(spark, documents):
    draw = random.Random(6)
    line = lambda: "the old man saw a big dog near the red house and went home".split()
    texts = [" ".join(w for _ in range(draw.randrange(1, 5)) for w in line()) for _ in range(150)]
    table = documents([(i, t, "en", "s") for i, t in enumerate(texts)] + [(900, None, "en", "s"), (901, " ", "en", "s")])
    model = pseudo_likelihood.train_masked_model(spark, table)
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(spark, table, model).collect()}
    assert (got[900].n_tokens, got[900].log_likelihood, got[901].per_token) == (0, 0.0, None)
    mixed = [draw.sample(t.split(), len(t.split())) for t in texts]
    sums, counts = pseudo_likelihood.log_likelihoods([" ".join(w).encode() for w in mixed], model)
    ordered = sum(r.log_likelihood for r in got.values())
    assert counts.sum() == sum(r.n_tokens for r in got.values())
    assert ordered / counts.sum() > sums.sum() / counts.sum() + 1


def test_rare_words_with_one_ending_are_told_apart(spark, documents):
    draw = random.Random(9)
    common = [f"w{i}" for i in range(120)]
    line = lambda: [draw.choice(common) for _ in range(30)]
    # Both rare words end alike, and each has its own neighbours.
    pairs = "the crimson walking stick", "a marble talking parrot"
    texts = [" ".join([*line(), pairs[i % 2], *line()]) for i in range(60)]
    texts += [f"so {pair} so" for pair in pairs] + ["so the crimson talking stick so", "so a marble walking parrot so"]
    table = documents([(i, t, "en", "s") for i, t in enumerate(texts)])
    model = pseudo_likelihood.train_masked_model(spark, table)
    got = [r.per_token for r in pseudo_likelihood.score_documents(spark, table, model).orderBy("doc_id").collect()]
    assert min(got[60:62]) > max(got[62:64]) + 0.5


def test_likelihoods_are_sums_over_masked_words(spark, documents, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "PART_BYTES", 200)
    draw = random.Random(10)
    texts = [" ".join(draw.choice("one two three four five six seven eight".split()) for _ in range(draw.randrange(12))) for _ in range(40)]
    table = documents([(i, t, "en", "s") for i, t in enumerate([*texts, *texts[:5]])])
    model = pseudo_likelihood.train_masked_model(spark, table)
    alone, beside = Counter(), Counter()
    for words in map(str.split, [*texts, *texts[:5]]):
        if words:
            alone.update(["", *words])
            beside.update(zip(["", *words], [*words, ""]))
    for r in pseudo_likelihood.score_documents(spark, table, model).collect():
        text, total = ([*texts, *texts[:5]])[r.doc_id], 0.0
        words = ["", *text.split(), ""]
        tokens, hashes, counts = pseudo_likelihood.tokens_of([text.encode()], model.frequent)
        network = model.context[pseudo_likelihood.contexts(tokens, counts)]
        assert r.n_tokens == len(tokens) == len(words) - 2 and (tokens < pseudo_likelihood.FREQUENT).all()
        for left, word, right, prior in zip(words, words[1:], words[2:], network.tolist()):
            weight = pseudo_likelihood.NETWORK_WEIGHT
            sides = ((beside[left, word], alone[left]), (beside[word, right], alone[right]))
            total += math.log(sum((pair - 1 + weight * math.exp(prior)) / (one - 1 + weight) for pair, one in sides) / 2)
        assert r.log_likelihood == pytest.approx(total, abs=1e-6)


def test_secrets_are_found_and_redacted(spark, documents):
    draw = random.Random(8)
    key = lambda n, signs: "".join(draw.choice(signs) for _ in range(n))
    rows, secrets = [], {}
    for i in range(120):
        words = _text(draw, "en", 40)
        if i % 3 == 0:
            secret = draw.choice((f"AKIA{key(16, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789')}", f"{key(20, '0123456789abcdef')}a1"))
            secrets[i] = secret
            words += f' password={secret} ' if secret.endswith("a1") else f" {secret}. "
        elif i % 3 == 1:
            words += f" call +1 (555) 555-{draw.randrange(1000, 9999)} or {key(16, '0123456789')}"
        rows.append((i, words, "en", "src/app"))
    rows += [(500, None, "en", "s"), (501, "", "en", None), (None, f"token = \"{key(30, '0123456789abcdef')}f0\"", "en", "s")]
    table = documents(rows)
    found = secret_scan.scan_secrets(spark, table)
    texts = {i: t for i, t, _, _ in rows}
    judged = found.collect()
    assert all(texts[r.doc_id][r.start : r.start + len(r.found)] == r.found for r in judged)
    assert {r.doc_id: r.found for r in judged if r.is_secret and r.doc_id is not None} == secrets
    cleaned = {r.doc_id: r for r in secret_scan.redact_secrets(table, found).collect()}
    assert len(cleaned) == len(rows) and "[secret]" in cleaned[None].text
    for i, text in texts.items():
        if i is not None:
            assert cleaned[i].text == (text.replace(secrets[i], "[secret]") if i in secrets else text)
            assert cleaned[i].n_chars == (None if text is None else len(cleaned[i].text))


def test_rare_secrets_are_found_among_many_harmless_findings(spark, documents):
    draw = random.Random(9)
    key = lambda n, signs: "".join(draw.choice(signs) for _ in range(n))
    # Made-up keys, phone numbers and words.
    rows = [(i, " ".join(f"call {key(3, '0123456789')}-{key(7, '0123456789')} or {key(18, 'abcdefghij')}" for _ in range(40)), "en", "s") for i in range(500)]
    secrets = {i: f"{key(30, '0123456789abcdef')}a1" for i in range(1000, 1012)}
    rows += [(i, f"see token = {secret} here", "en", "s") for i, secret in secrets.items()]
    judged = secret_scan.scan_secrets(spark, documents(rows), training_findings=200).where("is_secret").collect()
    assert {r.doc_id: r.found for r in judged} == secrets and len(judged) == len(secrets)


def test_short_passwords_are_found_where_they_are_given(spark, documents):
    # Made-up passwords.
    given = {
        'password="hunter2" x': "hunter2", "password = P@ssw0rd! x": "P@ssw0rd!", "pwd: correcthorse": "correcthorse", "DB_PASS=a.b,c;": "a.b,c",
        "postgres://app:s3cr3t@db/x": "s3cr3t", '{"api_key": "k,1", "n": 2}': "k,1", "?token=ab1&user=me": "ab1", "secret: 'two words'": "two words",
        "(password: x9y8).": "x9y8", "authToken => 'q1'": "q1", "password: $ecret(1": "$ecret(1",
    }
    harmless = ["author: Smith", "compass: north", "at 10:30 a@b.c", "password = getpass()", "password: ${DB_PASS}", "the token is", 'password="" n="x"']
    draw = random.Random(10)
    filler = [_text(draw, "en", 30) + f" call 555-{draw.randrange(1000, 9999)} or pqrstuvwxyzabcdefgh" for _ in range(60)]
    rows = [(i, t, "en", "s") for i, t in enumerate([*given, *harmless, *filler])]
    found = secret_scan.scan_secrets(spark, documents(rows))
    secrets = {rows[r.doc_id][1]: r.found for r in found.where("is_secret").collect()}
    assert secrets == given
    cleaned = {r.doc_id: r.text for r in secret_scan.redact_secrets(documents(rows), found).collect()}
    assert all(cleaned[i] == t.replace(given.get(t, "\0"), "[secret]") for i, t, _, _ in rows)


def test_secrets_in_no_rows(spark, documents):
    assert secret_scan.scan_secrets(spark, documents([])).collect() == []


def test_texts_with_very_many_candidates(spark, documents):
    # Made-up phone numbers, and one made-up password among them.
    numbers = "\n".join(f"call 0170{i:08d} now" for i in range(60_000))
    text = f"{numbers}\npassword = x9!kQ2#vv\n{numbers}"
    rows = [(1, text, "en", "s")] + [(i, f"token = {i}ab9f3c{i}e7d, call 0170{i:08d}", "en", "s") for i in range(10, 60)]
    found = secret_scan.scan_secrets(spark, documents(rows)).where("doc_id = 1").collect()
    assert len(found) == 120_001
    assert all(text[r.start : r.start + len(r.found)] == r.found for r in found)
    assert [r.found for r in found if r.is_secret] == ["x9!kQ2#vv"]


@pytest.mark.parametrize("value", ["a.b" * 1500 + "c", "w0rd" * 100, "x"])
def test_values_of_any_length_are_candidates(spark, documents, value):
    # Made-up values, given in several ways.
    texts = [f"password        = {value}", f'secret: "{value} {value}"', f"postgres://{'u' * 100}:{value}@db/x"]
    found = secret_scan.find_candidates(documents([(i, t, "en", "s") for i, t in enumerate(texts)]))
    whole = {(r.doc_id, r.found) for r in found.collect()}
    assert {(0, value), (1, f"{value} {value}"), (2, value)} <= whole


def test_redaction_keeps_columns_of_any_name(spark, documents):
    table = documents([(1, "password=k9!xQ2", "en", "s"), (2, "plain", "en", "s")])
    for name in ("places", "in_row", "judged", "key", "row", "cleaned"):
        table = table.withColumn(name, F.lit(name))
    found = table.select(F.xxhash64("doc_id", "source", "text").alias("key"), F.lit(0).alias("place"), (F.col("doc_id") == 1).alias("is_secret"))
    got = secret_scan.redact_secrets(table, found)
    assert got.columns == table.columns
    assert {(r.doc_id, r.text, r.places, r.in_row, r.key, r.row) for r in got.collect()} == {
        (1, "password=[secret]", "places", "in_row", "key", "row"), (2, "plain", "places", "in_row", "key", "row")
    }
