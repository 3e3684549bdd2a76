import random
import re

from pyspark.sql import functions as F

from lodestar.llm import personal_data, quality, secrets, urls


def test_measures_by_definition():
    m = quality.Measures("a b c x\n \na b c x\na#b é")
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines) == (10, 12, 1, 1)
    assert m.n_repeat_words == 8  # both runs of "a b c x"
    empty = quality.Measures(None)
    assert (empty.n_words, empty.word_chars, empty.n_repeat_words, empty.n_dup_lines) == (0, 0, 0, 0)


def test_order_of_rules_does_not_change_the_verdict(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good, "x"), (2, None, "x"), (3, "a b c " * 40, "x"), (4, good.replace(" ", "# "), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert [r.doc_id for r in quality.keep_good(docs, rules).collect()] == [1]
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0
    cheap, dear = quality.BASE_RULES
    costs = [quality.RuleCost(cheap.name, 9.0, 1), quality.RuleCost(dear.name, 1.0, 1)]
    assert quality.cascade_order(quality.BASE_RULES, costs) == (dear, cheap)


# Credentials below are random strings made up for the tests.
def hex_key(rng, n=40):
    return "".join(rng.choices("0123456789abcdef", k=n))


def test_failed_assignments_are_not_tried_again():
    assert [s for s, _ in secrets.base_spans("token = short, API_KEY: 'abcdefgh1'")] == [("assign", 15, 34)]
    assert secrets.base_spans('token=token="abcdefghij"') == []


def test_learned_formats_find_unlabelled_keys(spark):
    rng = random.Random(4)
    rows = [(i, f'token = "{hex_key(rng)}" and {rng.randrange(10**15, 10**16)} more') for i in range(300)]
    bare = hex_key(rng, 30)
    rows += [(1000, f"é {bare} end"), (1001, "1234567890123456"), (1002, None), (1003, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(docs, formats).collect()}
    assert found[1000] == [("format", 2, 32)]
    assert found[1001] == found[1002] == found[1003] == []
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, formats).collect()}
    assert clean[1000] == "é [SECRET] end" and clean[1002] is None
    assert clean[0].startswith("[SECRET]")


def test_merged_states_predict_held_out_words():
    rng = random.Random(6)
    words = ["k-" + "".join(rng.choices("ab", k=8)) for _ in range(300)]
    learned = secrets.Automaton(words[:200])
    assert min(map(learned.score, words[200:])) > max(map(learned.score, ["k-cccccccc", "zzzzzzzzzz"]))


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(7)
    parts = ["1", "25", "300", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "_", "😀"]
    parts += ["4111 1111 1111 1111", "+1 (555) 123-4567", "x@y.example", "10.0.0.1"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(2000)]
    rows += [(3000, None), (3001, "1.2.3.4 " * 600)]

    def digits(x):
        return [int(c) for c in x if c in "0123456789"]

    def luhn(x):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits(x)[::-1])) % 10 == 0

    plain = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(x)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = spark.createDataFrame([], "term string")
    for row in personal_data.find_personal_data(docs, terms).collect():
        expected = sorted(
            (m.start(), k, kind, m.end())
            for k, (kind, pattern, passes) in enumerate(plain)
            for m in re.finditer(pattern, row.text or "")
            if passes(m[0])
        )
        assert [(s.start, s.kind, s.end) for s in row.personal_data] == [(a, k, b) for a, _, k, b in expected]


def test_terms_that_stand_with_one_person_are_found(spark):
    rng = random.Random(8)
    words = [f"plain{chr(97 + i)}" for i in range(20)]

    def chat():
        return " ".join(rng.choices(words, k=12))

    rows = [(i, f"{chat()} Zorblax {chat()} zo@mail.example") for i in range(12)]
    rows += [(i, chat()) for i in range(100, 900)] + [(1000, f"ask Zorblax {chat()}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = personal_data.revealing_terms(docs)
    assert [r.term for r in terms.collect()] == ["Zorblax"]
    found = personal_data.find_personal_data(docs, terms)
    clean = {r.doc_id: r.text for r in personal_data.sanitize(found).collect()}
    assert clean[1000].startswith("ask [TERM] plain") and clean[0].endswith(" [EMAIL]")
    assert clean[100] == dict(rows)[100]


def test_a_short_nickname_in_one_long_chat_is_found(spark):
    # Invented chats.
    rng = random.Random(10)
    words = [f"plain{chr(97 + i)}" for i in range(20)]

    def chat(n):
        return " ".join(rng.choices(words, k=n))

    rows = [(i, " ".join(f"{chat(3)} Bob" for _ in range(20)) + " bo@mail.example") for i in range(2)]
    rows += [(i, chat(12)) for i in range(100, 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.term for r in personal_data.revealing_terms(docs).collect()] == ["Bob"]


def test_terms_are_found_without_moving_texts(spark, monkeypatch):
    # Invented chats.
    texts = ["ask Bob or Bob-Li at b@mail.example", "ask Bob or Bob-Li at b@mail.example", "xBob 9Bob Bobby", "", None]
    docs = spark.createDataFrame([(i % 4, text) for i, text in enumerate(texts)], "doc_id long, text string")
    terms = spark.createDataFrame([("Bob",), ("Bob-Li",), ("Bob",), (None,)], "term string")
    found = personal_data.find_personal_data(docs, terms)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    spans = [[(s.kind, s.start, s.end) for s in r.personal_data] for r in found.collect()]
    assert spans == [[("term", 4, 7), ("term", 11, 17), ("email", 21, 35)]] * 2 + [[]] * 3
    # More terms than are looked for text by text are joined, with the same result.
    monkeypatch.setattr(personal_data, "LISTED_TERMS", 1)
    joined = personal_data.find_personal_data(docs, terms)
    assert sorted(map(str, joined.collect())) == sorted(map(str, found.collect()))


def test_people_of_different_texts_keep_their_own_terms(spark):
    # Invented chats; the last two addresses always stand together.
    rng = random.Random(11)
    words = [f"plain{chr(97 + i)}" for i in range(20)]

    def chat():
        return " ".join(rng.choices(words, k=12))

    people = [("Zorblax", "a@mail.example"), ("Quimby", "10.0.0.1 10.0.0.2")]
    rows = [(i, f"{chat()} {name} {chat()} {address}") for name, address in people for i in range(12)]
    rows += [(i, chat()) for i in range(100, 900)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.term for r in personal_data.revealing_terms(docs).collect()) == ["Quimby", "Zorblax"]


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    rng = random.Random(9)

    def name(letters):
        return "".join(rng.choices(letters, k=10))

    rows = [(f"http://{name('aeimnrst')}.org/x",) for _ in range(400)]
    rows += [(f"http://{name('kqvwxyz0')}.bad/x",) for _ in range(400)]
    fair = [f"http://{name('aeimnrst')}.net/x" for _ in range(100)]
    foul = [f"http://{name('kqvwxyz0')}.net/x" for _ in range(100)]
    odd = [None, "", "no scheme", "HTTP://Sub.Example.ORG/es/1?q#f", "http://example.org", "http://notorg/"]
    table = spark.createDataFrame(rows + [(u,) for u in fair + foul + odd], "url string")
    rules = (*urls.RULES, urls.Rule("block", "bad/"))
    found = {r.url: r for r in urls.judge_urls(table, rules).collect()}
    assert sum(found[u].verdict == "allow" for u in fair) > 90
    assert sum(found[u].verdict == "block" for u in foul) > 45
    sub = found["HTTP://Sub.Example.ORG/es/1?q#f"]
    assert (sub.host, sub.path, sub.rule, sub.verdict) == ("sub.example.org", "/es/1", "example.org/es/", "block")
    assert found["http://example.org"].rule is None and found["http://notorg/"].rule is None
    assert (found[None].host, found[None].path, found[None].verdict) == ("", "", "allow")
    assert urls.judge_urls(table.where(F.lit(False))).count() == 0


def test_personal_data_leaves_columns_of_any_name_alone(spark):
    # Invented addresses.
    names = ["email", "ip", "card", "phone", "term", "_name", "_words", "_entities", "_email_found"]
    schema = "doc_id long, text string, " + ", ".join(f"{n} string" for n in names)
    rows = [(1, "Bob at x@y.example", *names), (2, None, *[None] * len(names))]
    docs = spark.createDataFrame(rows, schema)
    for listed in ([], [("Bob",)]):
        terms = spark.createDataFrame(listed, "term string")
        found = personal_data.find_personal_data(docs, terms)
        assert found.columns == [*docs.columns, "personal_data"]
        assert sorted(tuple(r)[:-1] for r in found.collect()) == rows
        spans = {r.doc_id: [s.kind for s in r.personal_data] for r in found.collect()}
        assert spans == {1: ["term"] * len(listed) + ["email"], 2: []}
    assert personal_data.find_personal_data(docs.limit(0), terms).count() == 0
