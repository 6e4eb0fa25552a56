import re
import time

from tillroll.llm import surrogates

# All people, numbers and addresses are made up for the test.
TEXTS = [
    None, "", "Clean text, version 1.2.3, 12345 and 10% of 2024-05-06.", "Mail Ann.Lee@Mail1.example.com or ann.lee@mail1.example.com!",
    "Call +1 (017) 555-7713, not +10175557713.", "From 42.144.35.254, not 300.1.2.3 or 1.2.3.4.5.", "Card 4041894974608795 or 4041 8949 7460 8795; 4041894974608796 is none.",
    "Mrs Anna Weber met Mr. Weber. ANNA WEBER left; Anna stayed.", "г-жа Анна Петрова и г-н Петров", "Dr. Weber",
    "x " * 50000 + "a@b.example", "Mail ann.lee@mail1.example.com", "same id",
]


def test_values_are_replaced_alike_everywhere(spark):
    rows = [(i if i < 12 else 11, t, "x", 0) for i, t in enumerate(TEXTS)] + [(None, "c@d.example", "x", 0)]
    df = spark.createDataFrame(rows, "id long, text string, surrogate string, known int")
    found = surrogates.replace(df, "id", "text", "a key").collect()
    assert len(found) == len(rows)
    texts = {r["id"]: r["text"] for r in found if r["text"] != "same id"}
    assert [texts[i] for i in (0, 1, 2)] == TEXTS[:3]
    first, second = re.fullmatch(r"Mail (\S+@\S+\.com) or (\S+@\S+\.com)!", texts[3]).groups()
    assert first == second == texts[11].removeprefix("Mail ") and "ann" not in texts[3].lower()
    a, b = re.fullmatch(r"Call \+1 (\(\d{3}\) \d{3}-\d{4}), not \+1(\d{10})\.", texts[4]).groups()
    assert re.sub(r"\D", "", a) == b != "0175557713"
    assert re.fullmatch(r"From (\d+\.){3}\d+, not 300.1.2.3 or 1.2.3.4.5.", texts[5]) and "42.144" not in texts[5]
    a, b = re.fullmatch(r"Card (\d{16}) or (\d{4} \d{4} \d{4} \d{4}); 4041894974608796 is none.", texts[6]).groups()
    assert a == b.replace(" ", "") and surrogates._check_digit(a[:-1]) == a[-1] and a != "4041894974608795"
    given, family, again = re.fullmatch(r"Mrs (\w+) (\w+) met Mr. (\w+)\. [A-Z]+ [A-Z]+ left; \w+ stayed\.", texts[7]).groups()
    assert family == again and given.endswith("a") and "Anna" not in texts[7] and family in texts[9]
    assert re.fullmatch(r"г-жа [А-Я][а-я]+а [А-Я][а-я]+а и г-н [А-Я][а-я]+", texts[8]) and "Петров" not in texts[8]
    assert "a@b.example" not in texts[10] and texts[None] != "c@d.example"
    again = {r["id"]: r["text"] for r in surrogates.replace(df, "id", "text", "a key").collect() if r["text"] != "same id"}
    other = {r["id"]: r["text"] for r in surrogates.replace(df, "id", "text", "other key").collect() if r["text"] != "same id"}
    assert again == texts and other[3] != texts[3]


def test_national_numbers_and_long_addresses_are_found():
    phones = {
        "(555) 123-4567": "15551234567", "555-123-4567": "15551234567", "1-555-123-4567": "15551234567", "+1 555 123 4567": "15551234567",
        "030 1234567": "0301234567", "(030) 123 45 67": "0301234567", "0171/2345678": "01712345678", "020 7946 0958": "02079460958",
        "01 23 45 67 89": "0123456789", "06-12345678": "0612345678", "0049 30 1234567": "49301234567", "0033 1 23 45 67 89": "33123456789",
    }
    for text, value in phones.items():
        for around in ("{}", "Call {}, or write.", "Call {}. Or write", "({})"):
            found = surrogates.mentions(around.format(text))
            assert [f[2:] for f in found] == [("phone", value[:1] if value[0] in "01" else value[:2], value)], (around, text)
            assert around.format(text)[found[0][0] : found[0][1]].strip("()") == text.strip("()")
    assert [f[4] for f in surrogates.mentions("Tel. 0301234567, fax: 555-1234, phone 00493012345678")] == ["0301234567", "5551234", "493012345678"]
    for text in ("2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334", "[2001:db8::8a2e:370:7334]:443", "2001:db8::8a2e:370:7334: up"):
        assert [f[2:] for f in surrogates.mentions(text)] == [("ip", "6", "2001:db8::8a2e:370:7334")], text
    assert surrogates.written("0049 30 1234567", "phone", "49987654321") == "0049 98 7654321"
    assert surrogates.written("(555) 123-4567", "phone", "12345678901") == "(234) 567-8901"


def test_plain_numbers_and_dates_stay():
    for text in (
        "2024-05-06", "05.06.2024", "05.06.2024 12:30", "05/06/2024 10", "01-02-2024 555", "2024-05-06 07:08:09", "12:30:45", "1234567890", "0301234567",
        "0.1234567", "3.14159 26535", "1,234,567.89", "1 234 567 890", "978-3-16-148410-0", "00 12 34 56 78 9a", "007 12", "10.5555 123", "a[1::2]", "std::face", "00:1a:2b:3c:4d:5e",
        "0012345678901", "05/2024 12345", "100 200 300 4000",
    ):
        assert surrogates.mentions(text) == [], text


def test_different_values_get_different_surrogates(spark):
    # So few names of three syllables are free that many are drawn again.
    values = spark.range(30000).selectExpr("'family' as kind", "'latin family' as form", "concat('name', id) as value")
    found = surrogates.assign(values.union(values), "a key").collect()
    assert len(found) == len({r["value"] for r in found}) == len({r["surrogate"] for r in found}) == 30000


def test_empty_table(spark):
    assert surrogates.replace(spark.createDataFrame([], "id long, text string"), "id", "text", "k").collect() == []


def test_a_person_has_one_surrogate_under_any_title(spark):
    texts = ["Dr Anna Weber", "Mrs Anna Weber", "Prof Anna Weber", "Mr Andrea Weber", "Mrs Andrea Weber", "Name: Anna Weber"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = [r["text"].split()[1:] for r in surrogates.replace(df, "id", "text", "k").orderBy("id").collect()]
    assert found[0] == found[1] == found[2] == found[5] and found[3] == found[4] and found[0][1] == found[3][1]
    assert found[0][0].endswith("a") and found[0][0] not in ("Anna", found[3][0])


def test_names_without_titles_accounts_and_streets_are_found():
    found = lambda text: [(text[m[0] : m[1]], m[2]) for m in surrogates.mentions(text)]
    assert found("Name: John Smith, 42. Smith agreed.") == [("John", "given"), ("Smith", "family"), ("Smith", "family")]
    assert found("See you.\nKind regards,\nJohn Smith\n") == [("John", "given"), ("Smith", "family")]
    assert found("John Smith (john.smith@mail.example)") == [("John", "given"), ("Smith", "family"), ("john.smith@mail.example", "email")]
    assert found("Pay DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432, not DE88370400440532013000.") == [
        ("DE89 3704 0044 0532 0130 00", "iban"), ("GB82WEST12345698765432", "iban")]
    assert found("lives at 12 High Street, then Hauptstraße 5b") == [("12 High Street", "street"), ("Hauptstraße 5b", "street")]
    for text in ("In 2011 Wall Street fell", "file name: Read Me", "the name John Smith", "Best regards from Paris", "PS12 3456 7890 1234", "Blue.Mug sold 3 Road Maps"):
        assert found(text) == [], text
    iban = surrogates.surrogate("k", "iban", "", "GB82WEST12345698765432", 0)
    assert iban == surrogates._iban("GB", iban[4:]) and iban[4:8].isalpha() and iban[8:].isdigit() and len(iban) == 22
    assert re.fullmatch(r"[1-9]{2} [A-Z][a-z]+ Street", surrogates.surrogate("k", "street", "", "12 high street", 0))
    assert re.fullmatch(r"[A-Z][a-z]+straße [1-9]b", surrogates.surrogate("k", "street", "", "hauptstraße 5b", 0))


def test_long_unbroken_strings_take_time_in_proportion():
    took = []
    for size in (200_000, 800_000):
        begun = time.process_time()
        assert [m[2] for m in surrogates.mentions("a1" * size + " a@b.example")] == ["email"]
        took.append(time.process_time() - begun)
    assert took[1] < 12 * took[0]
