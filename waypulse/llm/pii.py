"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Every value found in a text is replaced by another value of the same format. A
keyed Feistel network permutes the values of a format, so equal values get equal
pseudonyms in every document, different ones stay different, and only the key
links them back. Everything is a SQL expression; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What counts as personal, tried in this order at each place of a text.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}",
    "credential": r"\b(?:token|secret|password|api_key)\s{0,3}[=:]\s{0,3}[\"'][A-Za-z0-9_/+=-]{16,}+[\"']",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{3,4}[ .-]?\d{3,4}|(?:[ .-]?\d{2}){4})(?!\d)",
    "card": r"(?<!\d)(?:\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{13,19})(?!\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "date": (r"(?<![\d./-])(?:(?:19|20)\d\d([./-])(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])"
             r"|(?:0[1-9]|[12]\d|3[01])([./-])(?:0[1-9]|[12]\d|3[01])\3(?:19|20)\d\d)(?![\d/-]|\.\d)"),
}
PERSONAL = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _keyed(key: str, *parts: Column) -> Column:
    """A pseudo-random number below 2**60 that depends on the key and all parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _rotate(char: Column, by: Column) -> Column:
    """Move a digit or ASCII letter within its class; leave any other character."""
    out = char
    for low, high, size in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26)):
        out = F.when((char >= low) & (char <= high),
                     F.char(F.lit(ord(low)) + (F.ascii(char) - ord(low) + by) % size)).otherwise(out)
    return out


def permute_characters(value: Column, key: str) -> Column:
    """Feistel network over the halves of a string; each character keeps its class."""
    def step(state: Column, turn: Column) -> Column:
        left, right = state["left"], state["right"]
        moved = F.transform(F.split(left, ""), lambda c, i: _let(_keyed(key, turn, i, right), lambda by: _rotate(c, by)))
        return F.struct(right.alias("left"), F.array_join(moved, "").alias("right"))

    def run(whole: Column) -> Column:
        half = F.floor(F.length(whole) / 2).cast("int")
        start = F.struct(whole.substr(F.lit(1), half).alias("left"),
                         whole.substr(half + 1, F.length(whole)).alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step,
                           lambda s: F.concat(s["left"], s["right"]))
    return _let(value, run)


def _permute_pair(high: Column, low: Column, n_high: Column, n_low: Column, key: str) -> Column:
    """Feistel network over pairs of numbers below ``n_high`` and ``n_low``."""
    def step(state: Column, turn: Column) -> Column:
        moved = (state["high"] + _keyed(key, turn, F.lit("a"), state["low"]) % n_high) % n_high
        return _let(moved, lambda new: F.struct(new.alias("high"), (
            (state["low"] + _keyed(key, turn, F.lit("b"), new) % n_low) % n_low).alias("low")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)),
                       F.struct(high.cast("long").alias("high"), low.cast("long").alias("low")), step)


def _check_digit(body: Column) -> Column:
    """The digit that completes ``body`` to a number with a valid Luhn checksum."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: _let(
        c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return (10 - F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10) % 10


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    seen = lambda i: F.length(F.regexp_replace(shape.substr(F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c.between("0", "9"), digits.substr(seen(i), F.lit(1))).otherwise(c)), "")


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which becomes the new check digit.

    A number whose own check digit is wrong is no card number and stays as it is.
    """
    def run(digits: Column) -> Column:
        body = digits.substr(F.lit(1), F.length(digits) - 1)
        moved = _let(permute_characters(body, key + "card"), lambda new: F.concat(new, _check_digit(new).cast("string")))
        valid = F.right(digits, F.lit(1)).cast("int") == _check_digit(body)
        return F.when(valid, _let(moved, lambda new: _refill(value, new))).otherwise(value)
    return _let(F.regexp_replace(value, r"\D", ""), run)


def _phone(value: Column, key: str) -> Column:
    """Keep the country code and permute the other digits."""
    code = F.regexp_extract(value, r"^\+(?:1(?=\D|\d{10}$)|\d{1,3})", 0)
    rest = value.substr(F.length(code) + 1, F.length(value))
    return F.concat(code, _let(rest, lambda shape: _let(
        permute_characters(F.regexp_replace(shape, r"\D", ""), key + "phone"), lambda new: _refill(shape, new))))


def _ip(value: Column, key: str) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    size = F.lit(65536)
    moved = _permute_pair(part(1) * 256 + part(2), part(3) * 256 + part(4), size, size, key + "ip")
    return _let(moved, lambda m: F.concat_ws(".", *[
        x.cast("string") for h in ("high", "low") for x in (F.floor(m[h] / 256), m[h] % 256)]))


def _date(value: Column, key: str) -> Column:
    """Permute the days of a century; the order of the fields and the separator stay.

    Field order is year first, else day first where that is a date, else month
    first. What is no calendar date in any order stays as it is.
    """
    text = lambda at, n: value.substr(at, n).cast("int")
    year_first = value.rlike(r"^\d{4}")
    fields = F.when(year_first, F.struct(text(1, 4).alias("y"), text(6, 2).alias("m"), text(9, 2).alias("d"),
                                         value.substr(5, 1).alias("mark"), F.lit("ymd").alias("order"))
                    ).when(text(4, 2) > 12, F.struct(text(7, 4).alias("y"), text(1, 2).alias("m"), text(4, 2).alias("d"),
                                                     value.substr(3, 1).alias("mark"), F.lit("mdy").alias("order"))
                           ).otherwise(F.struct(text(7, 4).alias("y"), text(4, 2).alias("m"), text(1, 2).alias("d"),
                                                value.substr(3, 1).alias("mark"), F.lit("dmy").alias("order")))

    def place(f: Column) -> Column:
        """The first day of the date's century, the days since, and the factors of its length."""
        century = f["y"] - f["y"] % 100
        start = F.make_date(century, F.lit(1), F.lit(1))
        # 36,525 = 75 * 487 days if the century's first year is a leap year, else 36,524 = 92 * 397
        return F.struct(start.alias("start"), F.datediff(F.make_date(f["y"], f["m"], f["d"]), start).alias("days"),
                        F.when(century % 400 == 0, 75).otherwise(92).alias("rows"),
                        F.when(century % 400 == 0, 487).otherwise(397).alias("columns"))

    def write(f: Column, date: Column) -> Column:
        y, m, d = (F.date_format(date, p) for p in ("yyyy", "MM", "dd"))
        joined = lambda a, b, c: F.concat(a, f["mark"], b, f["mark"], c)
        return (F.when(f["order"] == "ymd", joined(y, m, d)).when(f["order"] == "mdy", joined(m, d, y))
                .otherwise(joined(d, m, y)))

    def move(f: Column) -> Column:
        shifted = _let(place(f), lambda p: _let(
            _permute_pair(F.floor(p["days"] / p["columns"]), p["days"] % p["columns"], p["rows"], p["columns"], key + "date"),
            lambda new: F.date_add(p["start"], (new["high"] * p["columns"] + new["low"]).cast("int"))))
        month = F.make_date(f["y"], F.least(f["m"], F.lit(12)), F.lit(1))
        valid = (f["m"] <= 12) & (f["d"] <= F.dayofmonth(F.last_day(month)))
        return F.when(valid, _let(shifted, lambda date: write(f, date))).otherwise(value)
    return _let(fields, move)


def _email(value: Column, key: str) -> Column:
    """Permute everything before the top-level domain; letter case is dropped."""
    ending = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    name = F.lower(value.substr(F.lit(1), F.length(value) - F.length(ending)))
    return F.concat(permute_characters(name, key + "email"), ending)


def _credential(value: Column, key: str) -> Column:
    """Keep the name and the quotes, permute what they hold."""
    name = F.regexp_extract(value, "^[^\"']*[\"']", 0)
    secret = value.substr(F.length(name) + 1, F.length(value) - F.length(name) - 1)
    return F.concat(name, permute_characters(secret, key + "credential"), F.right(value, F.lit(1)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by its format."""
    digits = lambda v, k: _let(permute_characters(F.regexp_replace(v, r"\D", ""), k + "national"),
                               lambda new: _refill(v, new))
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(value.contains("@"), _email(value, key)).when(value.startswith("+"), _phone(value, key))
            .when(is_a("ip"), _ip(value, key)).when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), digits(value, key))
            .when(value.rlike(r"^\d\d(?:\d\d)?[./-]\d\d[./-]\d\d(?:\d\d)?$"), _date(value, key))
            .when(is_a("card"), _card(value, key))
            .otherwise(_credential(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in column ``text`` replaced; other columns stay.

    Null and empty texts stay as they are; repeated rows get equal results.
    """
    gaps, found = "gaps of the text", "values of the text"
    pieces = F.zip_with(F.col(f"`{gaps}`"), F.transform(F.col(f"`{found}`"), lambda v: pseudonym(v, key)),
                        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    rewritten = F.when(F.size(F.col(f"`{found}`")) > 0, F.array_join(pieces, "")).otherwise(F.col(f"`{text}`"))
    # every pattern holds a digit, an at sign or a quote, which most texts lack
    matches = F.when(F.col(f"`{text}`").rlike("[0-9@\"']"),
                     F.regexp_extract_all(F.col(f"`{text}`"), F.lit(PERSONAL), F.lit(0)))
    return (docs.withColumn(found, matches)
            .withColumn(gaps, F.when(F.size(F.col(f"`{found}`")) > 0, F.split(F.col(f"`{text}`"), PERSONAL)))
            .withColumn(text, rewritten).drop(gaps, found))
