"""Pseudonyms keep formats, checks and links.  All numbers are made up."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from taskpulse.llm.pseudonyms import feistel, pseudonymise

TEXTS = [
    "pay 4111111111111111 or 4111 1111 1111 1111, not 4111111111111112",
    "call +1 (237) 555-0959 or +49 30 1234567; was +1 (237) 555-0959.",
    "from 10.0.0.1 and 999.1.1.1 on 2024-02-29, 2023-02-29, 31.12.1999",
    "mail Jo.Doe-7@mail.example.com\nssn 123-45-6789, version 2.0 of 2004",
    None,
    "",
    "nothing é here",
    "10.0.0.1",
    "x 10.0.0.1 " * 5000,
]


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_formats_and_links(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_card string")
    rows = {r.doc_id: r for r in pseudonymise(docs, "secret").collect()}
    cards = re.fullmatch(r"pay (\d{16}) or (\d{4} \d{4} \d{4} \d{4}), not 4111111111111112", rows[0].text)
    assert cards[1] == cards[2].replace(" ", "") != "4111111111111111" and luhn(cards[1]) and rows[0].n_card == 2
    phones = re.fullmatch(r"call (\+1 \(\d{3}\) \d{3}-\d{4}) or \+49 \d\d \d{7}; was (.*)\.", rows[1].text)
    assert phones[1] == phones[2] != "+1 (237) 555-0959" and rows[1].n_phone == 3
    found = re.fullmatch(r"from (\S+) and 999.1.1.1 on (\S+), 2023-02-29, (\d\d)\.(\d\d)\.(\d{4})", rows[2].text)
    assert found[2] != "2024-02-29" and date.fromisoformat(found[2]) and date(*map(int, found.group(5, 4, 3))) != date(1999, 12, 31)
    assert all(int(o) < 256 for o in found[1].split(".")) and (rows[2].n_ip, rows[2].n_date) == (1, 2)
    assert re.fullmatch(r"mail u\w{12}@mail.example.com\nssn (?!123-45-6789)\d{3}-\d\d-\d{4}, version 2.0 of 2004", rows[3].text)
    assert [rows[i].text for i in (4, 5, 6)] == [None, "", "nothing é here"]
    assert rows[7].text == found[1] and rows[8].text == f"x {found[1]} " * 5000 and rows[8].n_ip == 5000
    assert pseudonymise(docs, "other").filter("doc_id = 7").first().text != found[1]
    assert pseudonymise(docs.limit(0), "secret").count() == 0


def test_cards_beside_other_numbers(spark):
    card, amex = "4111 1111 1111 1111", "3782 822463 10005"
    texts = {
        f"card {card} 12/27": 1, f"{card} 123": 1, "qty 2 4111111111111111": 1, f"1234 {card}": 1, f"77 {amex} 1234, 5": 1,
        f"{card} {card} 4111111111111111": 3, f"{card} 555-123-4567 {card} 2024-02-29 {card} 10.0.0.1": 3,
        "4111 111111 111111 9999": 1, "1990 1991 1992 1993 1994 1995": 0, "1 " * 50_000: None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonymise(docs, "secret").collect()}
    for i, (text, n) in enumerate(texts.items()):
        new = rows[i].text
        assert re.sub(r"\d+", "0", new) == re.sub(r"\d+", "0", text)
        if n is not None:
            assert rows[i].n_card == n and (new == text) == (n == 0), text
            assert card not in new and amex not in new and "4111111111111111" not in new
    same = rows[0].text[5:24]
    assert luhn(same) and rows[0].text.endswith(" 12/27") and rows[1].text == f"{same} 123" and rows[3].text == f"1234 {same}"
    assert rows[2].text == f"qty 2 {same.replace(' ', '')}"
    assert (rows[6].n_phone, rows[6].n_date, rows[6].n_ip) == (1, 1, 1)


def test_dates_in_other_layouts(spark):
    texts = ["2024-02-29T10:00:00Z", "12/31/1999", "31/12/1999", "1.2.2024", "01.02.2024", "13/32/1999", "v1.2.3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in pseudonymise(docs, "secret").collect()}
    assert re.fullmatch(r"(?!2024-02-29)\d{4}-\d\d-\d\dT10:00:00Z", new[0])
    month, day, year = map(int, new[1].split("/"))
    assert date(year, month, day) != date(1999, 12, 31) and day > 12
    assert new[2] != texts[2] and int(new[2].split("/")[1]) <= 12
    assert [int(x) for x in new[3].split(".")] == [int(x) for x in new[4].split(".")] != [1, 2, 2024]
    assert [new[5], new[6]] == texts[5:]


def test_long_names_like_domains(spark):
    texts = ["a@" + "b." * 50_000 + "1", "a@" + "b." * 50_000 + "com", "x@" + "mail." * 20 + "example.com."]
    rows = pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "secret").orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[1].text == texts[1]  # too long to be an address
    assert rows[2].n_email == 1 and rows[2].text.endswith("@" + "mail." * 20 + "example.com.")


def test_the_permutation_is_one_to_one(spark):
    moved = spark.range(189 * 77).select(feistel(F.col("id"), F.lit(189), F.lit(77), "secret", "test").alias("v"))
    assert moved.agg(F.countDistinct("v"), F.min("v"), F.max("v")).first()[:] == (189 * 77, 0, 189 * 77 - 1)
