"""Models, page texts and benchmark passages on texts made up here."""
from pathlib import Path

import numpy as np
import pytest

from pyspark.sql import functions as F

from tillroll.llm import contamination, language, likelihood, pages, quality, urls

WORDS = {"en": "the and with that house water light stone".split(), "de": "der und mit dass haus wasser licht über".split()}


def texts(count):
    draw = np.random.default_rng(3)
    return [(i, " ".join(draw.choice(WORDS[lang], int(draw.integers(5, 60)))), lang)
            for i in range(count) for lang in ["en" if i % 2 else "de"]]


def test_language_of_unseen_texts(spark):
    docs = spark.createDataFrame(texts(400) + [(900, None, "en"), (901, "12 34! ½ ² Ⅳ", "de"), (902, "", None)],
                                 "doc_id long, text string, lang string").withColumns({"_group": F.lit(1), "_share": F.lit("x")})
    network = language.train(docs.where("doc_id < 300"))
    found = {r.doc_id: r for r in docs.where("doc_id >= 300").select(
        "doc_id", "lang", language.language(F.col("text"), network).alias("found")).collect()}
    assert np.mean([found[i].found.lang == found[i].lang for i in range(300, 400)]) > 0.97
    assert {found[i].found.lang for i in (900, 901, 902)} == {"und"}
    for known in (network, None):
        assert {r.doc_id for r in language.in_known_language(docs, known).collect()} == set(range(400))


def test_rare_languages_are_learned(spark):
    rows = texts(3000) + [(5000 + i, "et aqua lapis lux domus silentium", "la") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train(docs, sample=100)
    assert network.labels == ["de", "en", "la"]
    found = docs.where("lang = 'la'").select(language.language(F.col("text"), network).alias("found")).collect()
    assert {r.found.lang for r in found} == {"la"}


def test_quality_of_unseen_texts(spark):
    rows = [(i, t if i % 3 else "$$$ ### BUY!!! " * (i % 7 + 2), None) for i, t, _ in texts(300)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in docs.select(
        "doc_id", quality.quality(F.col("text"), quality.train(docs, labels)).alias("score")).collect()}
    assert all((found[i] > 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert 0 <= found[900] == found[901] <= 1


def test_forward_recursion_and_likelihoods(spark):
    draw = np.random.default_rng(4)
    chain = likelihood.Chain(draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3))
    chances = draw.dirichlet([1] * 9, 3).T
    sequences = [draw.integers(0, 9, n) for n in (1, 5, 128, 129, 700)]
    for text, found in zip(sequences, chain.log10(sequences, chances)):
        state, total = chain.start, 0.0
        for word in text:
            state = (state @ chain.moves) * chances[word]
            total += np.log10(state.sum())
            state = state / state.sum()
        assert found == pytest.approx(total)
    rows = texts(400) + [(900, None, None), (901, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = likelihood.scored(docs, F.col("doc_id") % 10 != 0, sample=300).toPandas().set_index("doc_id")
    assert len(found) == 402 and found.n_tokens[900] == found.n_tokens[901] == 1
    unseen = found[~found.learned]
    assert unseen.score.sum() > unseen.base_score.sum() + 0.1 * unseen.n_tokens.sum()
    assert likelihood.scored(docs.limit(0), F.lit(True)).count() == 0


def test_expected_counts_run_through_whole_texts():
    draw = np.random.default_rng(6)
    chain = likelihood.Chain(draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3))
    chances = draw.dirichlet([1] * 9, 3).T
    texts = [draw.integers(0, 9, n) for n in (1, 128, 300, 5)]
    of_words, of_moves, of_starts = np.zeros((9, 3)), np.zeros((3, 3)), np.zeros(3)
    for text in texts:
        ahead, back = [chain.start], [np.ones(3)]
        for word in text:
            ahead.append((ahead[-1] @ chain.moves) * chances[word])
        for word in text[::-1]:
            back.insert(0, chain.moves @ (chances[word] * back[0]))
        whole = ahead[-1].sum()
        of_starts += ahead[0] * back[0] / whole
        for t, word in enumerate(text):
            of_words[word] += ahead[t + 1] * back[t + 1] / whole
            of_moves += ahead[t][:, None] * chain.moves * chances[word] * back[t + 1] / whole
    found = chain.expected(texts, chances)
    assert np.allclose(found[0], of_words) and np.allclose(found[1], of_moves) and np.allclose(found[2], of_starts)
    assert found[3] == pytest.approx(chain.log10(texts, chances).sum())


def test_states_are_learned_from_words_outside_the_sample(spark):
    draw = np.random.default_rng(7)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{n}" for n in draw.integers(0, 400, 40))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = likelihood.scored(docs, F.lit(True), states=2, sample=6).toPandas()
    # Whoever knows a text's half of the 800 words is right about each of them with a chance of 1 in 400.
    assert found.score.sum() / found.n_tokens.sum() > -np.log10(400) - 0.01


def test_training_keeps_the_files_of_two_passes_only(spark, caplog):
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    tables = lambda: {f.parent for f in folder.rglob("*part-*")}
    before = tables()
    docs = spark.createDataFrame(texts(300), "doc_id long, text string, lang string")
    with caplog.at_level("INFO", likelihood.__name__):
        likelihood.scored(docs, F.lit(True), sample=20, least_gain=0.0001)
    assert len(caplog.records) > 3
    assert len(tables() - before) <= 3  # the texts, and the counts of the last two passes


def test_a_pass_writes_each_word_once(spark):
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(folder.rglob("*part-*"))
    words, draw = [f"word{n}" for n in range(4000)], np.random.default_rng(8)
    docs = spark.createDataFrame([(i, " ".join(draw.permutation(words))) for i in range(8)], "doc_id long, text string").repartition(8)
    likelihood.scored(docs, F.lit(True), sample=8, least_gain=0.1)
    sizes = {}
    for file in set(folder.rglob("*part-*")) - before:
        sizes[file.parent] = sizes.get(file.parent, 0) + file.stat().st_size
    # Four numbers of four bytes for each of 4,000 words, however many blocks have the word, and the files' heads.
    assert min(sizes.values()) < 2 * 4000 * 16


def test_passages_with_edits(spark):
    item = "a benchmark question about the colour of seven quiet mountains at dawn"
    changed = item.replace("seven", "sevem").replace("quiet ", "quet  ").upper()
    rows = [(1, "before " * 40 + item + " after" * 9), (2, "x " + changed), (3, item[:40] + " then something else entirely"),
            (4, None), (5, ""), (6, "colour of mountains " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.contaminated(docs, items).collect()}
    assert found == {(1, 7): 0, (2, 7): 2}
    assert {r.doc_id for r in contamination.uncontaminated(docs, items).collect()} == {3, 4, 5, 6}
    assert contamination.contaminated(docs, items.limit(0)).count() == 0


def fewest_edits(item, text):
    """Edits between ``item`` and the part of ``text`` most like it, one cell at a time."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def test_items_of_any_length_match_plain_alignment():
    draw = np.random.default_rng(8)
    word = lambda n: "".join(draw.choice(list("abcdefgh"), n))
    items, texts = [(i, word(5 + i % 56)) for i in range(250)], []
    for _, item in items:
        text = list(item)
        for _ in range(draw.integers(0, len(item) // 10 + 2)):
            at = int(draw.integers(0, len(text)))
            text[at:at + 1] = [[], [word(1)], [text[at], word(1)]][draw.integers(0, 3)]
        texts.append(word(20) + "".join(text) + word(20))
    for (i, item), text in zip(items, texts):
        found = {m["item_id"]: m["edits"] for index in contamination.indexes(items) for m in index.find(text)} if i % 50 == 0 else {
            m["item_id"]: m["edits"] for index in contamination.indexes([(i, item)]) for m in index.find(text)}
        for other, passage in items if i % 50 == 0 else [(i, item)]:
            edits = fewest_edits(passage, text)
            assert found.get(other) == (edits if edits <= len(passage) // 10 else None), (passage, text)
    assert contamination.indexes([(1, "abcd"), (2, None)]) == []


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p>One", "One"), ("plain &amp; simple", "plain & simple"),
    ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>First\n part<br>goes&nbsp;on.<p>Second.</article>"
     "<div class='comments'><p>A reader's long answer to the article above.</p></div><footer>Imprint</footer>",
     "Title\nFirst part goes on.\nSecond."),
    ("<script>var a='<p>no</p>'</script><div class=cookie>Accept</div><main><div><p>Text of the page itself.</div></main>",
     "Text of the page itself."),
])
def test_page_text(html, text):
    assert pages.main_text(html) == text


def test_url_rules_and_learned_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/": "allow"}
    made = [f"http://a{i}.casino{i}.net/win-{i}?a=1&b=2" for i in range(60)] + [f"https://site.org/docs/{'ab'[i % 2]}" for i in range(60)]
    odd = [None, "", "no scheme", "HTTP://WWW.Example.NET/en/x?y#z", "http://myexample.net/en/", "http://x.com"]
    table = spark.createDataFrame(list(enumerate(made + odd)), "page_id long, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in urls.judged(table, rules).orderBy("page_id").collect()]
    assert {f[3] for f in found[:60]} == {"block"} and {f[3] for f in found[60:120]} == {"allow"}
    assert [f[:3] for f in found[120:123]] == [("", "", None)] * 3
    assert found[123] == ("www.example.net", "/en/x", "example.net/en/", "allow")
    assert found[124] == ("myexample.net", "/en/", "net/", "block")
    assert found[125][2] is None and found[125][3] in ("allow", "block")
    assert urls.judged(table.limit(0), rules).count() == 0
