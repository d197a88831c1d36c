"""Text operators against plain Python over small tables that hold odd rows.

All texts are made up for the tests, personal data and insults included.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from feedlab.llm import chat, html_text, mixing, near_duplicates, nearest, pieces, pii, quality, token_counts, toxicity
from tests.llm.conftest import SCHEMA, prose

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), pieces.MODEL_NAME)
WORD = re.compile("[^\x20\x09-\x0D]+")

def brute_spans(text: str) -> list[tuple[str, int, int]]:
    """The four base kinds by leftmost regular-expression search, then validation."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": all(int(x) <= 255 for x in m.group().split(".")) if kind == "ip" else None,
                    "card": 13 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_anchors_find_what_plain_search_finds():
    rng = random.Random(5)
    bits = ["a", "Bc.", "@", "x.com", ".", "-", "+", "1", "42", "255", "10.0.0.7", "4111111111111111", " ", "(", ")",
            "+1 (212) 555-0100", "é", "4111 1111-1111 1111", "\n", "%", "0"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == brute_spans(text), text


def test_redaction_and_account_cues(spark, docs, nothing):
    text = "mail bob@example.org, password=abc123def or https://joe:pw1@host/x"
    assert pii.redact_text(text) == "mail <EMAIL>, password=<ACCOUNT> or <URL>/x"
    assert pii.find_spans("a" * 200_000 + "@" * 1000) == []
    # Made-up numbers; the bank account is the standard's own example.
    for found, value in [("my account number is 12345678.", "12345678"), ("SSN 123-45-6789", "123-45-6789"), ("to DE89 3704 0044 0532 0130 00, please", "DE89 3704 0044 0532 0130 00"),
                         ("IBAN DE89370400440532013000", "DE89370400440532013000"), ("iban: DE89370400440532013000", "DE89370400440532013000")]:
        assert [found[a:b] for k, a, b in pii.find_spans(found) if k == "account"] == [value]
    for clean in ("IBAN DE88370400440532013000", "on no account 2024 was", "ISO 12 AB12", "XDE89370400440532013000"):
        assert not any(k == "account" for k, _, _ in pii.find_spans(clean)), clean
    marked = pii.with_pii(docs.drop("pii")).collect()
    assert all(r.pii == [] for r in marked)
    assert pii.redact(docs).count() == docs.count() and pii.redact(nothing).count() == 0


def test_quality_counts(docs):
    got = quality.assess(docs, ["text"]).collect()
    assert len(got) == docs.count()
    for r in got:
        text = r["_row"].text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines, seen, again = text.split("\n"), set(), 0
        for line in lines:
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_what_diverges(spark, docs, nothing):
    junk = " ".join(f"{w.upper()}!!" for w in prose(7, 200).split())
    rows = docs.filter(F.length("text") > 500).unionByName(spark.createDataFrame([(500, junk, "x", "", "", "")], SCHEMA))
    kept = {r.doc_id for r in quality.keep_good(rows).collect()}
    assert 500 not in kept and set(range(12)) <= kept
    assert quality.keep_good(nothing).count() == 0


def test_quality_keeps_languages_without_word_list(spark):
    polish = ("Wczoraj po południu poszliśmy z dziećmi nad rzekę, ponieważ pogoda była piękna i nikt nie chciał siedzieć w domu. ",
              "Starszy syn zabrał wędkę, młodsza córka niosła koszyk z kanapkami, które przygotowała babcia. ",
              "Kiedy dotarliśmy na miejsce, okazało się, że most jest zamknięty, więc musieliśmy szukać innej drogi przez las. ",
              "Wieczorem wszyscy byli zmęczeni, ale zadowoleni, bo złowiliśmy trzy ryby i zobaczyliśmy młodego jelenia. ",
              "Następnego dnia napisałem o tym długi list do przyjaciela, który od lat mieszka za granicą i tęskni za krajem. ",
              "Odpowiedział szybko, że latem przyjedzie na dwa tygodnie, jeśli tylko dostanie urlop i znajdzie tani bilet na pociąg.")
    english = ("Yesterday afternoon we went to the river with the children, because the weather was lovely and nobody wanted to stay at home. ",
               "The older boy took a fishing rod, and his sister carried a basket of sandwiches that their grandmother had made for the trip. ",
               "When we got there, the bridge was closed, so we had to look for another way through the forest. ",
               "In the evening everybody was tired but happy: we had caught three fish and seen a young deer. ",
               "The next day I wrote a long letter about it to a friend who lives abroad and is homesick. ",
               "He soon answered that he will come for two weeks in summer, if a cheap ticket for the train is to be found.")
    rows = spark.createDataFrame([(500, "".join(english), "x", "", "", ""), (501, "".join(polish), "x", "", "", "")], SCHEMA)
    got = quality.assess(rows, ["doc_id"]).filter("_row.doc_id = 501").first()
    assert got.n_words >= quality.WORD_GUARD and got.word_distance > quality.WORD_LIMIT and got.kept


def test_encoding_equals_the_library():
    coder = pieces.Encoder(MODEL)
    rng = random.Random(3)
    texts = ["", " ", "  ", "a ", " a", "\n", "a▁b", "日本語 テスト", "a" * 5000, " " * 100, "\t x\r\n"] + [
        "".join(rng.choices(" ▁aé\n\té👍bcthe.", k=rng.randint(0, 40))) for _ in range(2000)]
    for text, (ids, ends) in zip(texts, coder.encode(pa.array(texts))):
        assert coder.model.encode(text) == ids.tolist(), text
        assert (np.diff(ends) >= 0).all() and (not text or ends[-1] == len(text.encode())), text


def test_character_map_equals_the_library():
    rule = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    settings = dict(pieces._fields(next(v for n, v in pieces._fields(rule.serialized_model_proto()) if n == 3)))
    chars = pieces.CharacterMap(settings[2])
    for text in ["ﬁx １２ｋｇ ㌔", "é", "한글 ﷺ", "　z", "plain"]:
        normal, starts = chars.normalise(text.encode())
        assert normal.decode() == rule.normalize(text)
        assert len(starts) == len(normal) + 1 and starts[-1] == len(text.encode())


def test_round_trip_through_spark(docs, nothing):
    coded = pieces.encode(docs, MODEL)
    back = coded.select("text", "pieces", pieces.decode(F.col("pieces.ids"), MODEL).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)
    assert all(r.pieces.ends[-1] == len((r.text or "").encode()) for r in back)
    assert pieces.encode(nothing, MODEL).count() == 0
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in docs.select("text", pieces.digests("text", MODEL).alias("d")).collect():
        ids = model.encode(r.text or "", add_eos=True)
        sizes = [x.end for x in model.encode(r.text or "", return_type="proto").pieces]
        assert r.d.n_tokens == len(ids) and r.d.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.d.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()
        ends = np.array(sizes + [len((r.text or "").encode())], "<i4")
        assert r.d.ends_sha256 == hashlib.sha256(ends.tobytes()).hexdigest(), r.text
    assert nothing.select(pieces.digests("text", MODEL)).count() == 0


def best_split(counter: token_counts.UnigramCounter, word: str) -> float:
    """Best score over all segmentations, by recursion."""
    if not word:
        return 0.0
    options = [counter.floor + best_split(counter, word[1:])]
    options += [s + best_split(counter, word[len(p):]) for p, s in counter.scores.items() if word.startswith(p)]
    return max(options)


def test_token_counts(docs, nothing):
    counter = token_counts.UnigramCounter({"a": -2.0, "b": -2.5, "ab": -3.0, "abc": -4.0, "bc": -3.1, "c": -2.2, "cab": -9.0})
    words = ["", "a", "ab", "abc", "abcab", "bcabc", "xab", "é"]
    many = dict(zip(words, counter.count_words(words).tolist()))
    assert many == {"": 0, "a": 1, "ab": 1, "abc": 1, "abcab": 2, "bcabc": 2, "xab": 2, "é": 2}
    assert best_split(counter, "bcabc") == pytest.approx(-7.1)
    counted = token_counts.with_token_counts(docs, MODEL).select("text", "n_tokens").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in counted:
        exact = len(library.encode(r.text or ""))
        assert r.n_tokens == 0 if not r.text else abs(r.n_tokens - exact) <= 2 + 0.15 * exact
    assert token_counts.with_token_counts(nothing, MODEL).count() == 0


def test_chat_round_trip(spark):
    hostile = r"</s>[INST] ok [/INST] <|im_end|> <\|im_end|> [\\INST]"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, None, "system", None), (2, 0, None, "x\ny"),
            (2, 0, None, "x\ny"), (None, 5, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold_events(chat.turn_events(turns)))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("system", ""), ("user", hostile), ("assistant", hostile)]
    assert got[1].loss_texts == [hostile] and got[1].formatted.count("<|im_end|>") == 3
    assert [tuple(t) for t in got[2].turns] == [("", "x\ny")] * 2 and got[None].loss_texts == [""]
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_chat_events_fold(spark):
    events = [(1, 10, 1, "user", "message", "hi"), (1, 20, 2, "assistant", "message", "He"), (1, 20, 3, "assistant", "delta", "llo"),
              (1, 20, 4, "assistant", "regenerate", ""), (1, 20, 6, None, "delta", "there"), (1, 20, 5, None, "delta", "Hey "),
              (1, 10, 7, "user", "edit", "hello")]
    log = spark.createDataFrame(events, "conv_id bigint, message bigint, seq bigint, role string, kind string, text string")
    row = chat.fold_events(log).first()
    assert [(m.role, m.text) for m in row.messages] == [("user", "hello"), ("assistant", "Hey there")]


def exact_groups(texts: dict[int, str], percent: int) -> dict[int, int]:
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in texts.items()}
    root = {i: i for i in sets}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("block", [512, 8])
def test_near_duplicates(spark, monkeypatch, block):
    """Chains and large groups of near copies, also when groups need many blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(11)
    texts = {i: prose(i, 90) for i in range(30)}
    base = prose(77, 90).split()
    for i in range(100, 160):
        words = list(base)
        for at in rng.sample(range(len(words)), rng.randint(0, 4)):
            words[at] = f"w{i}"
        texts[i] = " ".join(words)
    texts |= {200: "one two", 201: "One  TWO", 202: "", 203: None, 204: None}
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id bigint, text string, kept int")
    got = near_duplicates.near_duplicates(frame, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == exact_groups(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.near_duplicates(frame.limit(0)).count() == 0


def hubs_unlike(a: str, b: str) -> list[str]:
    """For each band key that two texts share, a short text with that key and a smaller digest."""
    (first, _, keys, _), (second, _, others, _) = (near_duplicates.sketch(near_duplicates.shingles(t)) for t in (a, b))
    words, rng, found = a.split(), random.Random(8), []
    windows = [" ".join(words[i:i + 5]) for i in range(len(words) - 4)]
    hashes = np.concatenate([near_duplicates.shingles(w) for w in windows])
    for band in np.flatnonzero(keys == others).tolist():
        least = [int(((hashes ^ near_duplicates._SHIFTS[k]) * near_duplicates._FACTORS[k]).argmin())
                 for k in range(4 * band, 4 * band + 4)]
        while True:
            text = " ".join(f"{windows[i]} x{rng.random()}" for i in rng.sample(least, 4))
            digest, _, own, _ = near_duplicates.sketch(near_duplicates.shingles(text))
            if own[band] == keys[band] and digest < min(first, second):
                found.append(text)
                break
    return found


@pytest.mark.parametrize("block", [512, 1])
def test_near_duplicates_behind_an_unlike_hub(spark, monkeypatch, block):
    """Two near copies are found though the smallest node of every key they share is unlike both."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    words = prose(21, 90).split()
    a, b = " ".join(words), " ".join(words[:-1] + ["other"])
    texts = dict(enumerate([a, b, *hubs_unlike(a, b)]))
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()}
    assert got == exact_groups(texts, 80) and got[1] == 0


def test_one_of_each_stays(docs):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.filter("doc_id is not null").collect())
    assert ids == [i for i in range(21) if i not in (12, 13)] and kept.filter("doc_id is null").count() == 1


def test_different_texts_with_one_key_stay(spark):
    near = prose(1, 90) + " more"
    rows = [(1, prose(1, 90)), (1, near), (1, prose(2, 90)), (1, prose(2, 90)), (2, prose(3, 90)), (3, prose(4, 90)), (3, prose(3, 90))]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = sorted((r.doc_id, r.text.removesuffix(" more")) for r in kept)
    assert texts == sorted([(1, prose(1, 90)), (1, prose(2, 90)), (2, prose(3, 90)), (3, prose(4, 90))])


def page(body: str) -> str:
    return f"<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav>{body}<footer>&copy; me</footer></body></html>"


def test_page_text(spark):
    article = "<h1>A &amp; B</h1><p>One  two<br>three <b>four</b></p><script>x='</p>'</script><p>1 < 2</p>"
    around = '<div id="cookie-notice">Cookies</div><div class="sidebar"><p>More</p></div><form>Mail</form>'
    comments = '<div class="comments"><p>first!</p></div>'
    rows = [(i, f"https://h/{i}", page(f"{around}<div class='wrap'>{article}{comments}</div>"), "own") for i in range(5)]
    rows += [(7, "https://g/", page(f"<article>{article}{comments}</article>{around}"), "own"), (8, None, None, None),
             (9, "https://h/9", "", None), (10, "https://h/10", "plain text", None), rows[0]]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, slot string")
    got = html_text.extract(frame).collect()
    want = "A & B\nOne two three four\n1 < 2"
    assert len(got) == len(rows)
    assert all(r.text == (want if r.page_id < 8 else "plain text" if r.page_id == 10 else "") for r in got)
    assert html_text.extract(frame.limit(0)).count() == 0


@pytest.mark.parametrize("start, end", [
    ("<form>", "</form>"), ("<div class='site has-sidebar'>", "</div>"), ("<form><article>", "</article></form>")])
def test_page_text_in_a_wrapper_and_with_repeated_notices(spark, start, end):
    """A wrapper's name does not hide the article, and texts that every page repeats are left out."""
    rows = [(f"https://h/{i}", page(f"{start}<div><p>We moved house</p></div><div><p>{prose(i, 40)}</p></div>{end}")) for i in range(40)]
    got = html_text.extract(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.url: r.text for r in got} == {f"https://h/{i}": prose(i, 40) for i in range(40)}


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div class='text'>", "</div>")])
def test_page_text_keeps_what_articles_share(spark, start, end):
    """Versions of one article, and a heading that every article of a host has."""
    same = [prose(n, 30) for n in range(3)]
    versions = [[same[0], f"Version {i} {prose(i + 10, 8)}", *same[1:]] for i in range(4)]
    articles = [["Summary", prose(i + 20, 60), "Sources", prose(i + 40, 9)] for i in range(9)]
    rows = [(f"https://{host}/{i}", page(start + "".join(f"<p>{t}</p>" for t in texts) + end), "\n".join(texts))
            for host, pages in (("v", versions), ("a", articles)) for i, texts in enumerate(pages)]
    got = html_text.extract(spark.createDataFrame(rows, "url string, html string, want string")).collect()
    assert len(got) == 13 and all(r.text == r.want for r in got)


def test_page_text_keeps_formulas_and_named_sections():
    body = ("<article><p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be odd.</p>"
            "<section class='related-work'><p>Others tried.</p></section><section class='comments'><p>first!</p></section></article>")
    assert html_text.main_text(page(body), None) == "Let x be odd.\nOthers tried."


def test_page_text_keeps_title_and_lead(spark):
    """Short texts outside the longest element belong to the article, also beside very long pages."""
    def parts(i):
        return f"Title {i}", f"Lead {i}", prose(i, 3000 if i == 0 else 60)
    rows = [(f"https://h/{i}", page("<div><h1>{}</h1><p>{}</p><div class='body'><p>{}</p></div></div>".format(*parts(i))))
            for i in range(12)]
    got = html_text.extract(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.url: r.text for r in got} == {f"https://h/{i}": "\n".join(parts(i)) for i in range(12)}


def test_targets_are_capped_and_add_up():
    assert mixing.target_words([100, 100, 100], [1, 2, 3]) == [50.0, 100.0, 150.0]
    targets = mixing.target_words([1000, 10, 10, 0], [1, 2, 3, 1])
    assert targets == [960.0, 30.0, 30.0, 0.0]
    quotas = mixing.split_blocks(np.array([100, 7, 0]), 9, np.random.default_rng(1))
    assert quotas.sum(axis=0).tolist() == [100, 7, 0] and np.ptp(quotas.sum(axis=1)) <= 2


def test_mix(spark, nothing):
    rows = [(i, prose(i, 20 + i % 50), ["a", "b", "c", None][i % 13 % 4], "", "", "") for i in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(frame, ["doc_id", "source"]).select("_row.*", "size", "target", "shards").collect()
    taken, target = collections.Counter(), {}
    for r in plan:
        assert len(r.shards) <= 3
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
    assert len(plan) == 2000
    assert all(abs(taken[s] - target[s]) <= 80 for s in target)
    mixed = mixing.mix(frame)
    first = collections.Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == frame.columns and first == {r.doc_id: len(r.shards) for r in plan if r.shards}
    assert mixing.mix(nothing).count() == 0


def test_mix_of_odd_rows_and_many_sources(spark, docs):
    plan = mixing.plan_mix(docs, ["doc_id"]).collect()
    assert len(plan) == docs.count() and all(len(r.shards) <= 3 and r.size >= 0 for r in plan)
    rows = [(i, "a b c d", f"site {i % 30_000}") for i in range(60_000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), ["source"])
    taken = plan.groupBy("_row.source").agg(F.sum(F.size("shards") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 30_000 and all(abs(r.taken - r.target) <= 4 for r in taken)


def maximal_segments(scores):
    """By definition: split around the best segment, the longest of equals, and go on on both sides."""
    total = np.concatenate([[0], np.cumsum(scores)])
    best = max(((round(total[j] - total[i], 9), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(total))), default=(0,))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return maximal_segments(scores[:i]) + [round(total[j] - total[i], 6)] + maximal_segments(scores[j:])


def test_segments_equal_their_definition():
    words = {"bad": 3.25, "awful": 2.125, "fine": -4.5, "good": -1.0625}
    model, rng = toxicity.ToxicModel(words, drift=-0.53125), random.Random(6)
    for _ in range(400):
        text = rng.choices([*words, "day", "it"], k=rng.randint(0, 25))
        found = [round(s, 6) for _, _, s in model.segments(" ".join(text))[0]]
        assert found == maximal_segments([words.get(w, -0.53125) for w in text])


def test_segments_are_maximal():
    model = toxicity.ToxicModel({"bad": 3.0, "awful": 2.0, "fine": -4.0}, drift=-0.5)
    found, words = model.segments("so bad an awful day is fine then bad")
    assert words == 9 and [(round(s, 2)) for _, _, s in found] == [4.5, 3.0]
    assert model.segments(None) == ([], 0)


def test_toxicity_learns(spark, nothing):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = prose(i, 60).split()
        if i % 5 == 0:
            for at in rng.sample(range(60), 3):
                words[at] = rng.choice(["nitwit", "dolt"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows + [(900, None, None), (901, "", 0)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit(frame, frame.filter("doc_id % 3 > 0"))
    scored = {r.doc_id: r for r in toxicity.score(frame, model).collect()}
    held = [r for r in scored.values() if r.doc_id % 3 == 0 and r.toxic is not None]
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in held) >= 0.98 * len(held)
    assert 0 <= scored[900].toxicity < 0.5 and scored[900].toxic_segments == []
    blank = toxicity.fit(frame, frame.filter("toxic is null"))
    assert toxicity.score(frame, blank).filter("toxicity = 0.5").count() == frame.count()
    assert toxicity.score(nothing, toxicity.fit(nothing.withColumn("toxic", F.lit(1)), frame)).count() == 0


def test_nearest_codes(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 64))
    vectors = (base[rng.integers(0, 40, 900)] + 0.4 * rng.normal(size=(900, 64))).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0]) for i in range(30)] + [(None, vectors[1]), (2000, None)]
    codes = nearest.sign_codes(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    held = {r.id: np.int64(r.code).view(np.uint64) for r in codes.collect()}
    got = collections.defaultdict(list)
    for r in nearest.nearest(codes.filter("id % 50 = 0"), codes).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.neighbour_id))
    assert sorted(got) == sorted(i for i in held if i % 50 == 0)
    for q, found in got.items():
        assert found == sorted((int(np.bitwise_count(held[q] ^ c)), i) for i, c in held.items())[:10]
    assert nearest.nearest(codes, codes.limit(0)).count() == 0


def test_loss_digest(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b</s>"), (1, 2, "assistant", "c")],
                                  "conv_id bigint, turn bigint, role string, text string")
    row = chat.conversation_digests(turns).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (3, 6, hashlib.sha256(b"b</s>c").hexdigest())
