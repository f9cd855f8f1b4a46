"""Operators that work text by text, on small made-up rows, against plain versions and round trips."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language, licenses, main_text, packing, pieces, pseudonyms, toxicity

KEY = b"made up for the test"
# Made-up texts with the odd cases every operator has to take: null, empty, blank, repeated, very long.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (5, "word " * 30_000), (None, "no key"), (6, "é日本 𝕏 \x00 end")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 7, 0.5) for i, t in ODD], "doc_id long, text string, lang_pred int, toxicity double")


def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_packing_keeps_every_token_once_and_respects_all_limits(spark, odd):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer())
    limits = packing.Limits(tokens=256, segments=5, loss_tokens=200)
    prompted = odd.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("prompt", F.when(F.col("doc_id") == 4, "say <|endoftext|> it " * 20))
    rows = packing.pack_examples(prompted, tokenizer(), limits, prompt="prompt").toPandas()
    for doc in prompted.collect():
        own = rows[rows["doc_id"] == doc["doc_id"]].sort_values("start")
        ids = [plain.encode(t or "", add_special_tokens=False).ids for t in (doc["prompt"], doc["text"])]
        assert b"".join(own["ids"]) == np.array([*ids[0], *ids[1], 0], np.uint32).tobytes()
        assert own["loss_tokens"].sum() == len(ids[1]) + 1
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        total = sequence["length"].sum()
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
        assert total <= 256 and total & (total - 1) == 0
        assert len(sequence) <= 5 and sequence["loss_tokens"].sum() <= 200


def test_packing_of_an_empty_table_is_empty(odd):
    assert packing.pack_examples(odd.limit(0), tokenizer()).count() == 0


def test_pieces_restore_texts_and_have_the_best_score(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    both = pieces.decode_texts(pieces.encode_texts(odd, model), model, text="again").collect()
    assert all(r["again"] == (r["text"] or "") for r in both) and len(both) == len(ODD)
    vocabulary = pieces.load_vocabulary(model)
    score = {vocabulary.texts[i].decode(): s for i, s in zip(vocabulary.ids, vocabulary.scores, strict=True)}
    for text in ("hello world again", "unbelievable  straßen", "aaaaaaaaaa bbb"):
        line = pieces.SPACE + text.replace(" ", pieces.SPACE)
        best = [0.0] + [-1e9] * len(line)
        for end in range(1, len(line) + 1):
            best[end] = max(best[start] + score.get(line[start:end], -1e6) for start in range(end))
        found = sum(score[vocabulary.texts[i].decode()] for i in pieces.encode([text], vocabulary)[0])
        assert found == pytest.approx(best[-1])


def test_pseudonyms_keep_formats_and_can_be_undone(spark, odd):
    # Made-up personal data.
    text = "mail a.b7@x.example.org, card 4111 1111 1111 1111, +1 (017) 555-7713, 10.1.2.3, 1980-02-29, DE89 3704 0044 0532 0130 00"
    new, spans = pseudonyms.pseudonymize(text, KEY)
    assert [k for _, _, k in spans] == ["email", "card", "phone", "ip", "date", "iban"]
    assert pseudonyms.pseudonymize(new, KEY, undo=True)[0] == text
    assert not any(text[a:b] == new[a:b] for a, b, _ in spans)
    card, iban = (next(new[a:b] for a, b, k in spans if k == kind).replace(" ", "") for kind in ("card", "iban"))
    assert pseudonyms.luhn(card) == 0 and pseudonyms.iban_remainder(iban) == 1
    assert sorted(pseudonyms.permute(i, 1000, KEY, "t") for i in range(1000)) == list(range(1000))
    kept = pseudonyms.replace_private_data(odd.withColumn("pii", F.lit("clash")), KEY)
    assert [(r["doc_id"], r["text"]) for r in kept.collect()] == ODD


@pytest.mark.parametrize("secret", [
    # Made-up keys without a digit.
    "sk_" + "abcdefgh" * 2, "ghp_" + "QwErTyUi" * 3, "xoxb-" + "ab_cd_ef" * 2, "AKIA" + "ABCDEFGH" * 2, "abcdefab" * 4, "FEDCBAFE" * 4])
def test_secrets_without_a_digit_are_replaced_in_any_text(secret):
    new, spans = pseudonyms.pseudonymize(f"the key is {secret} for now", KEY)
    assert [k for _, _, k in spans] == ["secret"] and secret not in new
    assert pseudonyms.pseudonymize(new, KEY, undo=True)[0] == f"the key is {secret} for now"


@pytest.mark.parametrize("length", [40, 128, 256, 3000])
def test_no_part_of_a_long_secret_stays(length):
    """Made-up tokens of one repeated character, where anything left would show."""
    for token in ("a1" * (length // 2), "sk_" + "Zz9" * (length // 3)):
        new, _ = pseudonyms.pseudonymize(f"token {token} end", KEY)
        kept = [x == y for x, y in zip(new[9:], f"token {token} end"[9:], strict=True)][: length - 8]
        assert sum(kept) < 0.2 * length + 8 and "1" * 12 not in "".join(str(int(k)) for k in kept)
        assert pseudonyms.pseudonymize(new, KEY, undo=True)[0] == f"token {token} end"


def test_letters_of_other_scripts_are_replaced():
    """A made-up Cyrillic mail name."""
    new, spans = pseudonyms.pseudonymize("пишите: иван.петров@пример.example.com", KEY)
    name = new[spans[0][0]:].split("@")[0]
    assert name != "иван.петров" and name[4] == "." and all("а" <= c <= "я" or c in "ѐёђѓєѕіїјљњћќѝўџ." or c.islower() for c in name)
    assert pseudonyms.pseudonymize(new, KEY, undo=True)[0].endswith("иван.петров@пример.example.com")


def test_only_numbers_with_a_right_check_digit_are_cards():
    """Made-up numbers: an order number, and a card next to another number."""
    assert pseudonyms.pseudonymize("order 4111111111111112 and DE88370400440532013000", KEY) == ("order 4111111111111112 and DE88370400440532013000", [])
    new, spans = pseudonyms.pseudonymize("paid 4111 1111 1111 1111 27 times", KEY)
    assert [k for *_, k in spans] == ["card"] and new.endswith(" 27 times") and "4111 1111" not in new


def test_private_data_is_found_where_a_plain_reading_finds_it():
    """Made-up values between made-up words: exactly they change, whatever stands around them."""
    values = ["jo@x.example.org", "4111 1111 1111 1111", "+1 (017) 555-7713", "10.1.2.3", "1980-02-29", "DE89370400440532013000", "078-05-1120", "ab12" * 10]
    words = ["on 12 May", "room 404,", "v1.2.3.4.5", "2024-13-45", "x" * 40, "1234567"]
    for i, value in enumerate(values):
        for j, word in enumerate(words):
            before, after = f"{word} ", f", {words[(j - i) % len(words)]}"
            new, spans = pseudonyms.pseudonymize(before + value + after, KEY)
            assert new.startswith(before) and new.endswith(after) and value not in new
            assert [(a, b) for a, b, _ in spans] == [(len(before), len(new) - len(after))]


def test_toxicity_sees_through_disguise_and_respects_exceptions():
    lexicon = toxicity.Lexicon({"clown": 5.0}, ("clown fish",))
    assert toxicity.score("you cl0wn", lexicon) > 0.5 and toxicity.score("you с1own".replace("1", "l"), lexicon) > 0.5
    assert toxicity.score("a clown fish", lexicon) < 0.5 and toxicity.score("clownery", lexicon) < 0.5
    assert toxicity.score(None, lexicon) == toxicity.score("", lexicon) < 0.5


def test_toxicity_learns_from_labels(spark, odd):
    # Made-up labelled texts: "zorb" marks toxic ones.
    rows = [(i, f"some plain words {i % 7} " + ("zorb" if i % 4 == 0 else "calm"), int(i % 4 == 0)) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(texts, texts)
    assert set(lexicon.weights) == {"zorb"}
    scored = toxicity.score_toxicity(texts, lexicon)
    assert scored.where((F.col("toxicity") >= 0.5) != (F.col("toxic") == 1)).count() == 0
    empty = toxicity.learn_lexicon(texts, texts.limit(0))
    assert toxicity.score_toxicity(odd, empty).where("toxicity < 0.5").count() == len(ODD)


def test_languages_are_read_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(language, "CHUNK", 100)
    texts = ["ab" * 20, None, "", "é" * 30, "c" * 500, "d", "e" * 99] * 20
    chunks = list(language.in_chunks(pa.RecordBatch.from_pydict({"text": pa.array(texts)}), "text"))
    assert [t for _, whole in chunks for t in whole] == [t or "" for t in texts]
    assert [t for part, _ in chunks for t in part.column("text").to_pylist()] == texts
    assert all(sum(len(t.encode()) for t in whole[1:]) <= 100 for _, whole in chunks)


def test_languages_of_mixed_text_are_labelled_by_span(spark, odd):
    # Made-up sentences in three languages.
    lines = {"en": "the quick brown fox jumps over the lazy dog and then runs through the wood",
             "de": "der schnelle braune fuchs springt über den faulen hund und läuft durch den wald",
             "ru": "быстрая лиса прыгает через ленивую собаку и бежит через лес"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(lines[k].split())), k) for i, k in enumerate(list(lines) * 40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = f"{lines['en']}. {lines['de']}. {lines['ru']}"
    main, _, spans = language.label_texts([mixed, "12 34", ""], model, 12.0)
    assert [s["lang"] for s in spans[0].as_py()] == ["en", "de", "ru"] and main[1:] == ["und", "und"]
    found = language.identify_languages(odd, model).collect()
    assert len(found) == len(ODD) and [r["lang_pred"] for r in found[:3]] == ["und"] * 3


def test_best_labels_match_a_search_over_all_paths():
    random = np.random.default_rng(3)
    scores, text = random.normal(size=(12, 3)) * 3, np.repeat([0, 2, 3], [5, 1, 6])
    got = language.best_labels(scores, text, 4, 2.0)
    for t in (0, 2, 3):
        own = scores[text == t]
        value = lambda path: sum(own[i, s] for i, s in enumerate(path)) - 2.0 * np.count_nonzero(np.diff(path))
        best = max(value(p) for p in np.ndindex(*[3] * len(own)))
        assert value(tuple(got[text == t])) == pytest.approx(best)


def test_licenses_are_found_by_phrase_and_by_template(spark, odd):
    notice = "Permission is hereby granted, free of charge,\n to any person obtaining a copy of this Software and its associated documentation files"
    rows = [(1, "x Under the MIT License, under THE mit license"), (2, notice), (3, "mit license"), (4, "CC BY-NC 4.0")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["places"], r["base_labels"], r["labels"]) for r in licenses.scan_licenses(texts).collect()}
    assert got[1] == (9, [1, 5], ["mit"], ["mit"]) and got[4] == (5, [0], ["cc-by-nc"], ["cc-by-nc"])
    assert got[2][1:] == ([], [], ["mit"]) and got[3][1:] == ([], [], [])
    plain = licenses.scan_licenses(odd).collect()
    assert len(plain) == len(ODD) and sorted(r["n_words"] for r in plain) == [0, 0, 0, 2, 2, 2, 3, 30_000]


def test_short_and_spread_notices_are_found_without_phrases(spark):
    short = {"gpl": "This work is licensed under the GNU General Public License, version 3.", "cc-by-nc": "Licensed under CC BY-NC 4.0.",
             "mit": "Released under the MIT License.", "apache-2": "Licensed under the Apache License, Version 2.0."}
    spread = " a b c d e ".join(licenses.TEMPLATES["unlicense"].split())  # 61 words
    rows = [(f"{label} {n}", "wort mit " * n + notice + " mit wort") for label, notice in short.items() for n in (0, 7, 31)]
    rows += [(f"unlicense {n}", "wort " * n + spread) for n in range(0, 64, 9)]
    texts = spark.createDataFrame(rows, "doc_id string, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(texts, phrases={"no such phrase": "none"}).collect()}
    assert got == {key: [key.split()[0]] for key, _ in rows}


def page(body: str) -> str:
    return f"<html><head><title>t</title></head><body>{body}</body></html>"


def test_main_text_comes_from_the_article_or_from_what_varies(spark):
    marked = page("<nav><a>Home</a></nav><article><h1>T &amp; x</h1><p>one<br>two <b>th</b>ree<p>four</article><div class='comments'><p>no</p></div><script>'<p>'</script>")
    rows = [(i, "http://a.example/x", page(f"<div><p>Our slogan</p><p>News of day {i}</p></div>"), "clash") for i in range(8)]
    rows += [(8, None, None, None), (9, "http://b.example", "", None), (10, "http://b.example", "<p>alone <unclosed", None)]
    rows += [(11, "http://c.example", marked, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert all(got[i] == f"News of day {i}" for i in range(8)) and got[8] == got[9] == "" and got[10].startswith("alone")
    assert got[11] == "T & x\n\none two three\n\nfour"


def test_copies_of_one_page_keep_their_text(spark):
    """Made-up pages of one host: five copies of an article without a mark, and an article with names that look like labels."""
    rows = [(i, "http://a.example/x", page("<div><p>First.</p><p>Second.</p></div>"), 1, 2) for i in range(5)]
    rows += [(5, "http://b.example/", page("<main><p class='search-results'>Found</p><p class='share'>Tell</p></main>"), 1, 2)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, _host int, blocks int")
    found = main_text.extract_main_text(frame)
    assert found.columns == [*frame.columns, "text"]
    assert [r["text"] for r in found.orderBy("page_id").collect()] == ["First.\n\nSecond."] * 5 + ["Found"]


def test_templates_equal_a_plain_comparison_of_all_pages(spark):
    """Made-up pages whose blocks are drawn from few lines, so that they share some always, some often, some in changing order."""
    import random

    chance, pages = random.Random(4), []
    for host in range(6):
        for _ in range(chance.choice([3, 7, 12])):
            own = [f"fixed {i}" for i in range(4)] + [f"often {i}" for i in range(5) if chance.random() < 0.7] + [f"own {chance.random()}"]
            if host % 2:
                chance.shuffle(own)
            pages.append((f"http://h{host}.example", own))
    rows = [(i, url, "".join(f"<p>{x}</p>" for x in own)) for i, (url, own) in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, (url, own) in enumerate(pages):
        near = [p for u, p in pages if u == url]
        held = {x: tuple(x in p for p in near) for x in own}
        alike = {v: [x for x in held if held[x] == v] for v in held.values()}
        in_order = {v: len({tuple(x for x in p if x in c) for p, h in zip(near, v, strict=True) if h}) == 1 for v, c in alike.items()}
        template = {x for x, v in held.items() if sum(v) >= 4 and sum(v) > len(near) / 2 and in_order[v]}
        assert got[i] == "\n\n".join(x for x in own if x not in template)


def test_license_join_finds_what_a_plain_comparison_of_all_stretches_finds(spark):
    """Made-up documents of shuffled, thinned and stretched notices, compared with every template at every place."""
    import random

    chance, templates = random.Random(3), licenses.TEMPLATES
    rows = [("nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.")]
    for n in range(120):
        label = chance.choice(list(templates))
        words = [w for w in templates[label].split() if chance.random() < 0.93]
        if n % 3 == 0:
            chance.shuffle(words)
        for _ in range(chance.choice([0, 3, 30, 60])):
            words.insert(chance.randrange(len(words) + 1), chance.choice(["wort", "the", "software", "license"]))
        rows.append((str(n), " ".join(["vor"] * chance.randrange(70) + words)))
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), phrases={"no such phrase": "none"}, notices={}).collect()
    sets = {label: set(t.split()) for label, t in templates.items()}
    telling = {"cc-by-nc": {"noncommercial"}, "cc-by-sa": {"sharealike"}}
    want = {}
    for key, text in rows:
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        stretches = [set(words[i: i + licenses.SPREAD]) for i in range(len(words))]
        want[key] = sorted(label for label, t in sets.items() if any(len(t & s) >= licenses.CONTAINMENT * len(t) and telling.get(label, set()) <= s for s in stretches))
    assert want["nc"] == ["cc-by-nc"] and sum(map(bool, want.values())) > 40
    assert {r["doc_id"]: r["labels"] for r in got} == want
