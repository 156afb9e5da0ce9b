"""Secrets, licences, personal data, benchmark items and quality on made-up texts."""
import random
import re

import pytest

from riskflow.llm.decontamination import contaminated_documents, drop_contaminated
from riskflow.llm.licenses import NOTICES, allowed_edits, find_notices, scan_licenses, seeds
from riskflow.llm.pseudonyms import Permutation, _luhn, pseudonymise, replacer
from riskflow.llm.quality import drop_low_quality, quality_scores
from riskflow.llm.secrets import find_secrets, mandatory_texts
from tests.llm.rows import SCHEMA, odd_rows, rows, sentence


def test_trigram_queries_follow_the_pattern():
    assert mandatory_texts("(?i:Token|secret)[:=]x+") == [frozenset({"token:", "token=", "secret:", "secret="})]
    assert mandatory_texts("abcd?e.*xyz") == [frozenset({"abce", "abcde"}), frozenset({"xyz"})]
    assert mandatory_texts("[0-9a-f]{24,}") == []


def test_secrets_equal_a_direct_scan(spark):
    # All credentials here are made up for the test.
    texts = ["é password = 'hunter22' and Token:abc", "secret: token: abcdefgh", 'API_KEY="a1b2c3d4e5"', "AKIA" + "Q7" * 9 + " AKIA12",
             "f" * 24 + " " + "0" * 23, "tokens are fine", "passwd=x.y/z+1 secret=123456", "ghp_" + "Z9" * 20]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    expected = {}
    for i, t in enumerate(texts):
        spans = [(m.start(), m.end(), "assign") for m in assign.finditer(t) if len(m[2]) >= 6]
        spans += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        expected[i] = sorted(spans + [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]{24,}", t)])
    expected[7].append((0, 44, "github"))
    found = find_secrets(spark.createDataFrame(rows(texts) + odd_rows(), SCHEMA)).collect()
    assert len(found) == len(texts) + len(odd_rows())
    for r in found:
        assert [(s.start, s.end, s.kind) for s in r.spans] == expected.get(r.doc_id, [])


def test_every_edited_notice_is_found():
    rng = random.Random(6)
    for notice in NOTICES:
        assert "".join(piece for _, piece in seeds(notice)) == notice
        for _ in range(20):
            text = list(notice)
            for _ in range(allowed_edits(notice)):
                text[rng.randrange(len(text))] = rng.choice("qz#")
            assert NOTICES[notice] in {label for _, _, label, _ in find_notices("xx yy " + "".join(text) + " zz")}


def test_an_edited_notice_before_an_exact_one_is_found():
    notice = "released under the mit license"
    edited = notice.replace("under", "undor")
    for text in (f"{edited} {notice}", f"{notice} {edited}"):
        assert [(a, b) for a, b, label, _ in find_notices(text) if label == "mit"] == [(0, 30), (31, 61)]


def test_many_notices_in_one_text_are_all_found():
    edited = "released undor the mit license "
    found = find_notices(edited * 3000)
    assert [a for a, *_ in found] == list(range(0, len(edited) * 3000, len(edited)))


def test_many_secrets_in_one_text_are_all_found(spark):
    # Credentials made up for the test.
    text = " ".join(f"token=é{i} token=abcdef{i}" for i in range(2000))
    spans = find_secrets(spark.createDataFrame(rows([text]), SCHEMA)).first().spans
    assert [text[s.start:s.end] for s in spans] == [f"token=abcdef{i}" for i in range(2000)]


def test_phrases_count_words(spark):
    texts = ["Licensed CC-BY, all rights\nreserved. ALL RIGHTS RESERVED", "all rights", "é all rights reserved"]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows(texts) + odd_rows(), SCHEMA)).collect()}
    assert sorted((p.word, p.label) for p in found[0].phrases) == [(1, "cc-by"), (3, "reserved"), (6, "reserved")]
    assert found[0].n_words == 9 and found[1].phrases == [] and found[2].phrases[0].word == 1
    assert found[900].n_words == 0 and found[904].n_words == 30_000


def test_permutation_is_a_bijection_without_fixed_points():
    for size in (2, 3, 10, 97, 1000):
        permute = Permutation(b"k", "test")
        image = [permute(x, size) for x in range(size)]
        assert sorted(image) == list(range(size)) and all(x != y for x, y in enumerate(image))


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for the test; the first card number is valid, the second is not.
    texts = ["Call +1 (212) 555-0134 or jo.doe7@mail.example.com on 2021-02-28", "4111 1111 1111 1111 and 4111111111111112",
             "from 10.0.0.1, born 28.02.2021, not 31.02.2021", "again jo.doe7@mail.example.com", "GB82 WEST 1234 5698 7654 32"]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows(texts) + odd_rows(), SCHEMA), b"key").collect()}
    new = [found[i].text for i in range(5)]
    assert found[0].pseudonyms == ["email", "phone", "iso_date"] and found[4].pseudonyms == ["iban"]
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub(r"\d", "9", t))
    assert shape(new[0]) == shape(texts[0])
    card = re.match(r"[\d ]+(?= and)", new[1])[0].replace(" ", "")
    assert card != "4111111111111111" and _luhn(card[:-1]) == int(card[-1]) and "4111111111111112" in new[1]
    assert "31.02.2021" in new[2] and "28.02.2021" not in new[2]
    assert re.search(r"\S+@\S+", new[0])[0] == re.search(r"\S+@\S+", new[3])[0] != "jo.doe7@mail.example.com"
    assert found[900].text is None and found[901].text == ""
    assert replacer(b"key")(texts[0])[0] == new[0] != replacer(b"other")(texts[0])[0]


def test_pseudonyms_beside_other_numbers():
    # Personal data made up for the test.
    replace = replacer(b"key")
    card = replace("4111 1111 1111 1111")[0]
    for after in (" 12/27", " 123", " 12 27", ""):
        for before in ("", "12 "):
            new, kinds = replace(f"{before}4111 1111 1111 1111{after}")
            assert (new, kinds) == (before + card + after, ["card"])
    day = replace("2020-12-25")[0]
    assert replace("at 2020-12-25T10:00Z") == (f"at {day}T10:00Z", ["iso_date"])
    year, month, day_of_month = day.split("-")
    assert replace("12/25/2020") == (f"{month}/{day_of_month}/{year}", ["day_first"])
    for invalid in ("13/25/2020", "4111 1111 1111 1112 12/27", "2020-13-25T10:00", "2020-12-25Tx"):
        assert replace(invalid) == (invalid, [])


def test_phone_and_security_numbers_never_stay():
    # Numbers made up for the test.
    replace = replacer(b"key")
    for number, code in (("+12125550134", "+1"), ("+442071838750", "+44"), ("+35315550123", "+353"), ("+44 20 7183 8750", "+44 "),
                         ("(212) 555-0134", "("), ("212-555-0134", "")):
        new, kinds = replace(f"call {number} now")
        assert kinds == ["phone"] and number not in new and new.startswith(f"call {code}")
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"call {number} now")
    assert replace("+442071838750")[0] == replace("+44 20 7183 8750")[0].replace(" ", "")
    for number in ("001-01-0001", "665-99-9999", "667-01-0001", "899-99-9999", "123-45-6789"):
        area, group, serial = map(int, replace(number)[0].split("-"))
        assert replace(number)[0] != number and 0 < area < 900 and area != 666 and group and serial
    assert re.fullmatch(r"9\d\d-\d\d-\d{4}", replace("912-34-5678")[0]) and replace("912-34-5678")[0] != "912-34-5678"
    assert replace("000-12-3456 and 666-12-3456") == ("000-12-3456 and 666-12-3456", [])


@pytest.fixture(scope="module")
def items():
    return [(1, "When the small shop opens early in the morning, Anna buys 12 apples for 3 dollars each and then Anna gives half "
          "of them away, so how much money is left in the jar?"),
            (2, " ".join(sentence(random.Random(7), 25))), (3, "too short"), (None, "x"), (4, None)]


def test_items_are_found_with_other_numbers_and_names(spark, items):
    rng = random.Random(8)
    around = lambda t: " ".join(sentence(rng, 30)) + ". " + t + " " + " ".join(sentence(rng, 30))
    exact, other = items[0][1], items[0][1].replace("Anna", "Boris").replace("12", "1,500").replace("3 dollars", "8 euros")
    mixed = items[0][1].replace("Anna buys", "Boris buys")
    docs = spark.createDataFrame(rows([around(exact), around(other), around(mixed), around(items[1][1]), around("")]) + odd_rows(), SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): True, (3, 2): False}
    assert drop_contaminated(docs, benchmark).count() == docs.count() - 3
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_edited_copies_of_items_are_found(spark):
    # All items are made up for the test.
    story = ("When the small shop opens early in the morning, Anna buys 12 apples for 3 dollars each and then Anna gives half of them "
             "away, so how much money does Anna keep for the rest of the long week?")
    plain = " ".join(sentence(random.Random(10), 15))
    words = plain.split()
    rng = random.Random(11)
    around = lambda t: " ".join(sentence(rng, 30)) + ". " + t + " " + " ".join(sentence(rng, 30))
    texts = [" ".join([*words[:7], "inserted", *words[7:]]), story.replace("Anna", "Mary Ann").replace("12", "15"),
             story.replace("and then", "and only then"), story.replace("and then", "and"), " ".join(words[:7])]
    docs = spark.createDataFrame(rows(map(around, texts)), SCHEMA)
    found = contaminated_documents(docs, spark.createDataFrame([(1, story), (2, plain)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.reworded for r in found} == {(0, 2): False, (1, 1): True, (2, 1): False, (3, 1): False}


def test_short_items_are_found(spark):
    rng = random.Random(12)
    items = [" ".join(sentence(rng, n)) for n in range(2, 14) for _ in range(5)] + ["What is 5 plus 7?"]
    around = lambda t: " ".join(sentence(rng, 30)) + " " + t + " " + " ".join(sentence(rng, 30))
    docs = spark.createDataFrame(rows([*map(around, items), around("so. What is 6 plus 9?")]), SCHEMA)
    found = contaminated_documents(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    last = len(items)
    assert {(r.doc_id, r.item_id): r.reworded for r in found} == {(i, i): False for i in range(last)} | {(last, last - 1): True}


def test_exact_copies_of_items_full_of_slots_are_found(spark):
    items = ["Add 12 and 7 and 30 and 45, 18, 22, 91, 60 then 5", "WHICH RIVER FLOWS THROUGH THE OLD TOWN OF THE NORTHERN KINGDOM",
             "How Many Small Boats Cross Our Wide Bay Every Single Morning"]
    rng = random.Random(13)
    around = lambda t: " ".join(sentence(rng, 30)) + " " + t + " Then " + " ".join(sentence(rng, 30))
    other = ["Add 13 and 8 and 31 and 46, 19, 23, 92, 61 then 6", "WHICH SONG COMES FROM THE NEW FILM OF THE SOUTHERN STUDIO"]
    docs = spark.createDataFrame(rows(map(around, items + other)), SCHEMA)
    found = contaminated_documents(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(i, i, False) for i in range(3)} | {(3, 0, True)}


def test_items_full_of_numbers_must_be_whole_and_consistent(spark):
    item = "Add 12, 7 and 30, 45 and 18, 22, 12, 60 then 5"
    texts = ["Add 13, 8 and 31, 46 and 19, 23, 13, 61 then 6",  # each number stands for one other
             "Add 13, 8 and 31, 46 and 19, 23, 14, 61 then 6",  # 12 would be both 13 and 14
             "8 and 31, 46 and 19, 23, 13, 61 then 6"]  # lacks the first two words
    around = lambda t: "so it goes. " + t + " or more of them"
    docs = spark.createDataFrame(rows(map(around, texts)), SCHEMA)
    found = contaminated_documents(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.covered, r.reworded) for r in found] == [(0, 1.0, True)]


def test_common_phrases_drop_no_documents(spark):
    docs = spark.createDataFrame(rows(["well yes of course", "what is the name of this river", "nothing here"]), SCHEMA)
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "What is the name of this river")], "item_id long, text string")
    assert {r.doc_id for r in contaminated_documents(docs, benchmark).collect()} == {0, 1}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {0, 2}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark, least_words=1).collect()} == {2}


@pytest.mark.parametrize("pool", [200, None])
def test_few_labels_are_all_used(spark, pool):
    # Bounds of the whole sample would leave about two of these labels.
    rng = random.Random(14)
    texts = [" ".join(w + "$$$" if i % 4 == 0 else w for w in sentence(rng, 20)) for i in range(20_000)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    found = quality_scores(docs, labels, 200, pool).select("doc_id", "accepted").collect()
    assert sum(r.accepted == (r.doc_id % 4 > 0) for r in found) >= 0.97 * len(found)


def test_quality_on_held_out_documents(spark):
    rng = random.Random(9)
    texts = [" ".join(w + "$$$" if i % 4 == 0 else w for w in sentence(rng, 50)) for i in range(800)]
    docs = spark.createDataFrame(rows(texts) + odd_rows(), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(500)] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    found = quality_scores(docs, labels).collect()
    unseen = [r for r in found if r.doc_id is not None and 500 <= r.doc_id < 800]
    assert len(found) == docs.count() and sum(r.accepted == (r.doc_id % 4 > 0) for r in unseen) >= 0.97 * len(unseen)
    assert quality_scores(docs, labels.where("quality = 1")).where("accepted").count() == docs.count()
    assert drop_low_quality(docs.limit(0), labels).count() == 0


def test_rows_of_one_id_are_judged_by_their_own_texts(spark):
    rng = random.Random(19)
    texts = [" ".join(w + "$$$" if i % 2 == 0 else w for w in sentence(rng, 50)) for i in range(400)]
    table = rows(texts) + [(i + 1, t, "en", "s", 0, "again", "y", "z") for i, t, *_ in rows(texts)[:20:2]]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100, 400)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(table, SCHEMA)
    left = drop_low_quality(docs, labels)
    assert left.columns == docs.columns
    assert {i for i, *_ in left.collect()} >= set(range(1, 20, 2)) and left.where("shard = 'again'").count() == 0
