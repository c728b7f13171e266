"""Corpus operators on small made-up tables, against brute-force versions,
with odd rows: nulls, empty and very long texts, ties, repeated rows, empty
tables and extra columns."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from oeeforge.llm.components import connected_components
from oeeforge.llm.decontamination import find_contamination
from oeeforge.llm.extraction import extract_text, main_text
from oeeforge.llm.language_id import identify, learn_languages
from oeeforge.llm.line_dedup import drop_repeats, winnow
from oeeforge.llm.mixing import mix_sources
from oeeforge.llm.near_dedup import dart_minhash, drop_near_duplicates, near_duplicates
from oeeforge.llm.neighbours import nearest_neighbours
from oeeforge.llm.quality import learn_quality, quality_score
from oeeforge.llm.secret_scan import find_secrets, labelled_samples, learn_models
from oeeforge.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string, hash string"


def prose(seed: int, n: int, letters: str = "abdeilmnorst") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", "extra") for i, t in texts], DOCS)


def test_a_repeated_passage_is_cut_out_of_the_middle_of_a_line(spark):
    passage, a, b = prose(1, 60), prose(2, 80), prose(3, 90)
    long = prose(4, 30_000)
    texts = [
        (1, " ".join(a[:40] + passage + a[40:])),
        (2, " ".join(b[:33]) + " " + " ".join(passage) + "\n" + " ".join(b[33:])),
        (3, " ".join(passage[:49])),  # too short a repetition
        (4, None), (5, ""), (None, " ".join(passage)),
        (6, " ".join(passage)), (7, " ".join(long)), (8, " ".join(long[500:])), (8, " ".join(long[500:])),
    ]
    rows = drop_repeats(documents(spark, texts)).collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts)
    assert out[2]["text"].split() == b and out[2]["n_deleted"] == 60
    place = out[2]["deleted"][0]
    assert texts[1][1][place["start"] : place["stop"]].split() == passage
    for same in (1, 3, 4, 5, None, 7):
        assert out[same]["text"] == dict(texts)[same]
    assert out[6]["text"] == "" and out[8]["text"] == "" and out[8]["hash"] == "extra"
    assert drop_repeats(documents(spark, [])).count() == 0


def test_a_part_in_earlier_text_does_not_hide_a_repeated_passage(spark):
    texts = []
    for k in range(20):
        passage = prose(k, 50)
        part = passage[:40] if k % 2 else passage[10:]
        for n, words in enumerate((part, passage, passage)):
            texts.append((3 * k + n, " ".join(prose(100 + 3 * k + n, 30) + words + prose(900 + 3 * k + n, 30))))
    out = {r["doc_id"]: r["n_deleted"] or 0 for r in drop_repeats(documents(spark, texts)).collect()}
    assert out == {i: 50 if i % 3 == 2 else 0 for i, _ in texts}


def test_every_window_holds_a_fingerprint():
    rng = np.random.default_rng(1)
    for values in (rng.integers(1, 2**60, 500), np.ones(300), np.tile([5, 3, 9], 100), rng.integers(1, 4, 400)):
        kept = winnow(values.astype(np.uint64), 25)
        assert np.diff(np.concatenate([[-1], kept, [len(values)]])).max() <= 25
    assert len(winnow(np.ones(24, np.uint64), 25)) == 0


def test_signatures_agree_as_often_as_weighted_sets_are_alike():
    rng = np.random.default_rng(2)
    elements = rng.integers(1, 2**62, 300).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    alike = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = (dart_minhash(elements, a, 2000) == dart_minhash(elements, b, 2000)).mean()
    assert abs(agree - alike) < 0.05


def test_near_duplicate_classes_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for family in range(6):
        base = prose(family, 150)
        for member in range(12):
            words = list(base)
            for _ in range(member % 6):
                words[rng.randrange(150)] = "changed"
            texts.append((len(texts), " ".join(words)))
    texts += [(100, None), (101, ""), (102, "two words"), (103, "Two, words!"), (None, "two words"), (104, "...")]
    texts += [(105, " ".join(prose(9, 20_000)))]
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in texts[:72] for w in [t.split()]}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert {i: got[i] for i in label} == label
    assert got[103] == 102 and got[None] is None and all(got[i] == i for i in (100, 101, 102, 104, 105))
    kept = drop_near_duplicates(docs)
    assert kept.count() == len(set(label.values())) + 6 + 0 and kept.where("hash = 'extra'").count() == kept.count()
    assert near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_inside_a_large_family_of_one_template(spark):
    template, texts = prose(1, 300), []
    for i in range(400):  # all 0.78 alike, and each even one 0.82 like the next
        texts.append((i * 7919 % 100_003, " ".join(template + prose(1000 + i // 2, 10) + prose(90_000 + i, 31))))
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    ids = [i for i, _ in texts]
    assert got == {i: min(pair) for pair in zip(ids[::2], ids[1::2]) for i in pair}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1)]
    labels = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert labels == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_secrets(spark):
    # Credentials made up for the test.
    key = "Zk3Qv9XbT7LwP2sRm8YdHc4J"
    text = f'é token = "abcdef1" password:x1 AKIA{"Q7" * 9} and {"0a1b" * 7} then {key} internationalisation_of_names'
    docs = documents(spark, [(1, text), (2, None), (3, ""), (4, "token: token:abcdefgh"), (5, "plain words " * 20_000)])
    training = documents(spark, [(i, " ".join(prose(i, 30, "abcdefghiklmnoprstuvwy"))) for i in range(400)])
    ratios = learn_models(labelled_samples(training))
    out = {r["doc_id"]: r for r in find_secrets(docs, ratios).collect()}
    places = {m: text.index(m) for m in ("token", "AKIA", "0a1b", key)}
    assert out[1]["spans"] == (
        f"assign:{places['token']}:{places['token'] + 16},access:{places['AKIA']}:{places['AKIA'] + 22},"
        f"hex:{places['0a1b']}:{places['0a1b'] + 28},random:{places[key]}:{places[key] + len(key)}"
    )
    assert (out[1]["n_assign"], out[1]["n_access"], out[1]["n_hex"]) == (1, 1, 1)
    assert all(out[i]["spans"] == "" for i in (2, 3, 4, 5))
    assert learn_models(labelled_samples(documents(spark, []))) == [0.0] * 128**2


def test_quality_tells_held_out_noise_from_prose(spark):
    def text(i):
        words = prose(i, 60)
        noisy = [w + "$$$" for w in words]
        return "\n".join(" ".join((noisy if i % 3 == 0 else words)[k : k + 12]) for k in range(0, 60, 12))

    docs = documents(spark, [(i, text(i)) for i in range(90)] + [(200, None), (201, ""), (202, "x " * 50_000)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(7, None), (None, 1), (999, 0)], "doc_id long, quality int")
    scores = dict(map(tuple, docs.select("doc_id", quality_score(F.col("text"), learn_quality(docs, labels))).collect()))
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(60, 90))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[200] == scores[201]
    none = learn_quality(docs, labels.limit(0))
    assert documents(spark, []).select(quality_score(F.col("text"), none)).count() == 0


@pytest.mark.parametrize("ranges", [1, 7])
def test_url_rules_match_brute_force(spark, ranges):
    rng = random.Random(3)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "a-b.org", "com", "a.com", "A.Com", ""]
    paths = ["", "/", "/x", "/x/y", "/xy", "/z?q=/x"]
    rules = [(h.lower(), p.split("?")[0], v) for h in hosts for p in paths for v in ("allow", "block") if rng.random() < 0.2]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)] + ["http://hot.org/x"] * 300 + [None, "no url", ""]
    rows = spark.createDataFrame(list(enumerate(urls)), "row long, url string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    got = {r["row"]: (r["rule"], r["verdict"]) for r in judge_urls(rows, table, ranges=ranges).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
                if (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[i] == (max(fits)[3:] if fits else (None, "allow")), url
    assert judge_urls(rows.limit(0), table).count() == 0


def test_languages_are_told_apart_on_held_out_text(spark):
    alphabets = {"aa": "abcdeil", "bb": "elmnost"}
    rows = [(i, " ".join(prose(i, 40, a)), lang, "s", "x") for i in range(40) for lang, a in alphabets.items()]
    docs = spark.createDataFrame(rows + [(99, None, "aa", "s", "x"), (98, "x", None, "s", "x")], DOCS)
    pieces = [*"abcdeilmnost", "▁", "ab", "el", "st", "▁a"]
    model = learn_languages(docs.where("doc_id < 20 or doc_id > 90"), pieces)
    out = docs.where("doc_id between 20 and 40").select("lang", identify(F.col("text"), model).alias("g")).collect()
    assert all(r["lang"] == r["g"]["lang"] and 0.5 < r["g"]["score"] <= 1 for r in out)
    odd = documents(spark, [(1, None), (2, "12 -- 3"), (3, "½ ²"), (4, "ж" * 5000)]).select(identify(F.col("text"), model).alias("g"))
    assert [r["g"]["lang"] for r in odd.collect()][:3] == ["und"] * 3
    nothing = learn_languages(documents(spark, []), pieces)
    assert documents(spark, [(1, "abc")]).select(identify(F.col("text"), nothing)["lang"]).first()[0] == "und"


def test_main_text_of_pages(spark):
    body = "<p>First &amp; longest paragraph of the story,<br>with   two lines.<p>Second <a href=x>linked</a> one."
    menu = "<ul class='menu'>" + "<li><a href=/a>Link text of a menu</a>" * 20 + "</ul>"
    page = f"<html><head><title>T</title><script>var a='<p>';</script></head><body>{menu}<div id=story><h1>Head</h1>{body}</div>" \
        "<div class='cookie-notice'>We use cookies to make this long notice.</div><footer>Footer text</footer>"
    wanted = "Head\n\nFirst & longest paragraph of the story, with two lines.\n\nSecond linked one."
    assert main_text(page) == wanted
    assert main_text(page.replace("id=story", "id=story><header>Site</header><article").replace("</div><div", "</article></div><div")) == wanted
    odd = [(1, page), (2, None), (3, ""), (4, "<"), (5, "</p></div>"), (6, "<div>" * 3000 + "deep"), (7, "just text"), (8, "<article><p>cut o")]
    rows = extract_text(spark.createDataFrame([(i, h, 5) for i, h in odd], "page_id long, html string, n_chars int")).collect()
    out = {r["page_id"]: r["text"] for r in rows}
    assert [out[i] for i in (2, 3, 5, 6, 7, 8)] == ["", "", "", "deep", "just text", "cut o"]
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_an_article_in_several_blocks_is_kept_whole():
    parts = [[f"Paragraph {k} of part {part}. " + " ".join(prose(10 * part + k, 50)) for k in range(5)] for part in (1, 2)]
    blocks = "".join("<div>" + "".join(f"<p>{p}</p>" for p in part) + "</div>" for part in parts)
    menu = "<div>" + "<a href=/x>Other page</a> " * 20 + "</div>"
    assert main_text(f"<body>{menu}<h1>The heading</h1>{blocks}") == "\n\n".join(["The heading", *parts[0], *parts[1]])


def test_names_of_elements_tell_the_article_from_its_surroundings():
    story = "<p>One long paragraph that tells the whole story.</p><p>And a second one.</p>"
    wanted = "Title\n\nOne long paragraph that tells the whole story.\n\nAnd a second one."
    for page in (
        f"<body class='search'><div class='wrap has-sidebar'><div class='post-header'><h1>Title</h1></div>{story}</div><div id=sidebar>Other</div>",
        f"<main><div class=header><h1>Title</h1></div>{story}</main><article class='comment'>A reader's long opinion on this long story.</article>",
        f"<div class=siteHeader>My site</div><div id=content><h1>Title</h1>{story}</div><div id=comments><article>I disagree.</article></div>",
    ):
        assert main_text(page) == wanted, page


def test_a_main_text_survives_its_class_names():
    texts = [f"Paragraph {k}. " + " ".join(prose(k, 50)) for k in range(4)]
    widget = "<div class='elementor-widget elementor-widget-{}'>{}</div>"
    built = widget.format("heading", "<h2>Title</h2>") + "".join(widget.format("text-editor", f"<p>{t}</p>") for t in texts)
    rest = "<div class='cookie-notice'>We use cookies.</div><div class='widget related'>Read this next.</div>"
    plain = "<h2>Title</h2>" + "".join(f"<p>{t}</p>" for t in texts)
    for page in (
        f"<body><div>{built}</div>{rest}",
        f"<body><article>{built}</article>{rest}",
        f"<body><div class='layout sidebar-right'>{plain}</div>{rest}",
        f"<body><div class=search-result-page>{plain}</div>{rest}",
    ):
        assert main_text(page) == "\n\n".join(["Title", *texts]), page


@pytest.mark.parametrize("block_words", [10**6, 40])
def test_contamination_matches_brute_force(spark, block_words):
    items = [(1, " ".join(prose(1, 30))), (2, "What is IT?"), (3, None), (4, "..."), (2, "what is it"), (10, " ".join(prose(2, 14)))]
    a, b = prose(1, 30), prose(2, 14)
    texts = [(1, " ".join(a[3:20]) + " x " + " ".join(b).upper()), (2, "so what is it what is it?"), (3, " ".join(a[:12])),
             (4, None), (5, ""), (6, " ".join(prose(8, 30_000) + a))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(documents(spark, texts), bench, block_words=block_words).collect()
    out = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found}
    assert out == {1: (32, 31, ["1", "10"], True), 2: (7, 6, ["2"], True), 3: (12, 0, [], False), 4: (0, 0, [], False),
                   5: (0, 0, [], False), 6: (30_030, 30, ["1"], False)}
    assert find_contamination(documents(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0


def test_mixture_meets_weights_and_budget(spark):
    rows = [(i, " ".join(["w"] * 10), "x", "big" if i % 10 else f"small{i % 3}", "e") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9000, None, "x", "big", "e"), (9001, "", "x", None, "e")], DOCS)
    mixed = mix_sources(docs, entropy=1.0, repeats=3.0).cache()
    tokens = {r["source"]: (r["t"], r["p"]) for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("t"), F.max("pass").alias("p")).collect()}
    assert sum(t for t, _ in tokens.values()) == pytest.approx(30_000, rel=0.03)
    assert all(t == pytest.approx(3000, rel=0.06) for s, (t, _) in tokens.items() if s != "big")  # three times each
    half = mixed.where("position < 0.5 and source = 'big'").agg(F.sum("n_tokens")).first()[0]
    assert half == pytest.approx(tokens["big"][0] / 2, rel=0.1)
    assert mixed.groupBy("doc_id", "pass").count().where("count > 1").isEmpty()
    assert mix_sources(documents(spark, [])).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)) + rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] * 2
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [math.nan] * 16), (5060, [math.inf] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, sample=1000, block_rows=400).toPandas()
    stored = vectors.astype(np.float32).astype(float)
    hits = 0
    for q, near in got.groupby("query_id"):
        score = (stored[q] * stored).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:20]
        hits += len(set(best) & set(near.vec_id))
        assert near.sort_values("rank").score.is_monotonic_decreasing and q not in set(near.vec_id)
    assert len(got) == 150 * 20 and hits / len(got) > 0.9
    few = nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2, 3, 4]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
