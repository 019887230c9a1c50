"""The secret scanner against regular expressions. All credentials here are made up."""

import random
import re

import pytest

from shoplens.llm.secret_scan import BASE_RULES, RULES, SecretRule, SecretScanner, find_secrets

ASSIGN = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(RULES)


def by_expressions(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_equals_regular_expressions_on_random_texts(scanner):
    parts = ["password", "Secret", "token", "api_key", "apikey", "AKIA", ":", "=", " ", '"', "'", "abcdef",
             "0123456789abcdef" * 2, "ABCDEFGH12345678", "é", "𝄞", "x", "\n", "AKIAAKIA", "toKen", "\0"]
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert [s for s in scanner.spans(text) if s[1] < len(BASE_RULES)] == by_expressions(text), text


def test_a_match_that_is_too_short_uses_its_text_up(scanner):
    assert list(scanner.spans('secret:token" : token=abcdef')) == [(16, 0, 28)]


@pytest.mark.parametrize(("kind", "secret"), [
    ("github", "ghp_" + "a1B2" * 9), ("slack", "xoxb-123456789012-abcdef"),
    ("jwt", "eyJhbGciOi.eyJzdWIiOi." + "x" * 30), ("private_key", "-----BEGIN RSA PRIVATE KEY-----")])
def test_forms_of_known_services(scanner, kind, secret):
    kinds = [RULES[rule].kind for _, rule, _ in scanner.spans(f"see {secret} there")]
    assert kind in kinds


def test_rules_that_cannot_be_followed_at_once_are_refused():
    with pytest.raises(ValueError):
        SecretScanner((SecretRule("nested", "ab+c|b", "[b-z]"),))
    with pytest.raises(ValueError):
        SecretScanner((SecretRule("open", "(a", "b"),))


def test_odd_rows(spark):
    rows = [(1, None, "old"), (1, "", "old"), (2, "é token=abcdef", "old"), (2, "é token=abcdef", "old")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()
    assert [len(r["secrets"]) for r in found] == [0, 0, 1, 1]
    assert tuple(found[2]["secrets"][0]) == ("assign", 2, 14)
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
