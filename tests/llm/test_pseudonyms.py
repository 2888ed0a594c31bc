# All names, numbers and secrets here are made up for the tests.
import re

import pytest

from tarmac.llm import pseudonyms

KEY = b"a made-up key"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 26, 97, 1000])
def test_permutation_is_one_to_one_and_moves_all(size):
    p = pseudonyms.Permutation(KEY, "x", size)
    images = [p(i) for i in range(size)]
    assert sorted(images) == list(range(size))
    assert size == 1 or all(i != j for i, j in enumerate(images))


@pytest.mark.parametrize(
    "value, kind",
    [
        ("jo.doe7@mail.example.com", "email"), ("+1 (976) 555-3436", "phone"), ("(212) 555-0188", "phone"),
        ("4111111111111111", "card"), ("4111 1111 1111 1111", "card"), ("GB82 WEST 1234 5698 7654 32", "account"),
        ("GB82WEST12345698765432", "account"), ("123-45-6789", "identity"), ("233.254.104.120", "address"),
        ("1984-02-29", "date"), ("31.12.1999", "date"), ("12/31/1999", "date"),
        ("b44e15e09fd311c3cf3163b66d5a9875b883d8ce", "secret"),
    ],
)
def test_value_changes_within_its_format(value, kind):
    text = f'token = "{value}" end' if kind == "secret" else f"Before {value}, after {value}. End"
    new, kinds = pseudonyms.pseudonymise(text, KEY)
    assert set(kinds) == {kind} and value not in new
    fresh = new[len(text.split(value)[0]) :].split(re.split(re.escape(value), text)[1])[0]
    again, kinds_again = pseudonyms.pseudonymise(text.replace(value, fresh), KEY)
    assert set(kinds_again) == {kind}, (value, fresh)  # the pseudonym is valid too
    if kind not in ("address", "secret"):
        shape = lambda v: re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", v)))
        assert shape(fresh) == shape(value)
    if kind != "secret":
        assert new.count(fresh) == 2


@pytest.mark.parametrize("text", ["4111111111111112", "Version 2.0", "999.1.1.1", "2021-02-30", "1234567", "a@b", "x = \"hi\"", "GB00WEST12345698765432", "000-12-3456"])
def test_invalid_values_stay(text):
    assert pseudonyms.pseudonymise(text, KEY) == (text, [])


def test_values_side_by_side_are_all_replaced():
    new, kinds = pseudonyms.pseudonymise("+1 (826) 555-4081 190.137.223.204 +44 20 7946 0958 170.106.47.218", KEY)
    assert kinds == ["phone", "address", "phone", "address"]
    new, kinds = pseudonyms.pseudonymise("4111111111111111 5500000000000004!!", KEY)
    assert kinds == ["card", "card"] and new.endswith("!!")


@pytest.mark.parametrize("number", ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32"])
def test_account_number_ends_where_its_country_says(number):
    new, kinds = pseudonyms.pseudonymise(f"Pay {number} BIC or {number} NOW 12", KEY)
    assert kinds == ["account", "account"] and number not in new
    assert re.fullmatch(r"Pay .{%d} BIC or .{%d} NOW 12" % (len(number), len(number)), new)


def test_values_after_a_false_account_number_are_found():
    new, kinds = pseudonyms.pseudonymise("ref AB12 4111 1111 1111 1111", KEY)
    assert kinds == ["card"] and new.startswith("ref AB12 ")


@pytest.mark.parametrize(
    "one, other",
    [
        ("+442079460958", "+44 20 7946 0958"), ("+44 (0)20 7946 0958", "+44 20-7946-0958"), ("+1 (976) 555-3436", "(976) 555-3436"), ("+1 976 555 3436", "976.555.3436"),
        ("GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"), ("4111-1111-1111-1111", "4111111111111111"), ("1984-02-29", "29.02.1984"),
    ],
)
def test_spellings_of_one_value_stay_linked(one, other):
    texts = [pseudonyms.pseudonymise(f"see {value}, please", KEY) for value in (one, other)]
    assert [len(kinds) for _, kinds in texts] == [1, 1]
    plain = lambda text: sorted(re.findall(r"\d+", text)) if "-02-" in one else re.sub(r"\+44|\+1(?= )|\(0\)|[^0-9A-Z]", "", text)
    assert plain(texts[0][0]) == plain(texts[1][0]) and one not in texts[0][0]


@pytest.mark.parametrize(
    "text", ["api_key=Zk81hq7TTe2p", "token = 'q8Zk81hqTe2p'", "password: hunter2hunter2", 'SECRET="correcthorse"', '{"access_token": "Zk81hq7TTe2p"}', "?key=Zk81hq7TTe2p&x=1"]
)
def test_secrets_are_found_in_any_quotes(text):
    new, kinds = pseudonyms.pseudonymise(text, KEY)
    assert kinds == ["secret"] and len(new) == len(text) and new != text
    assert re.sub("[A-Za-z0-9]{10,}", "", new) == re.sub("[A-Za-z0-9]{10,}", "", text)


@pytest.mark.parametrize("text", ["The key: patience and practice.", "key: Windows2000", "password: something", "the token = nothing", "monkey business"])
def test_prose_is_no_secret(text):
    assert pseudonyms.pseudonymise(text, KEY) == (text, [])


def test_key_comes_from_the_session_or_is_new(spark):
    assert pseudonyms.session_key(spark) != pseudonyms.session_key(spark)
    spark.conf.set(pseudonyms.KEY_SETTING, "made up")
    try:
        assert pseudonyms.session_key(spark) == "made up"
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)


def test_documents(spark, texts, odd_texts):
    rows = pseudonyms.with_pseudonyms(texts(*odd_texts, "ask jo@example.com", extra=True), "k").orderBy("doc_id").collect()
    assert [r.text for r in rows[:-1]] == odd_texts and rows[0].private == []
    assert rows[-1].private == ["email"] and rows[-1].words == "x"
    assert pseudonyms.with_pseudonyms(texts(), "k").count() == 0
