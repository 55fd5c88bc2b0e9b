"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Every value is checked before it is replaced: card numbers by their check digit, bank
accounts by their remainder, dates by the calendar and network addresses by their range. A
keyed Feistel network then permutes the value within its own format, so the pseudonym is
valid in turn, different values stay different, and a value gets the same pseudonym in
every document and in every notation. Without the key the change can't be undone.

A Feistel network splits a value into two halves and changes each half in turn by an amount
that depends on the key and the other half. All of it runs as SQL expressions on the
matches found in a text; there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

#: What may be a personal value, by kind. The first kind that fits wins.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4}"
ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
TAX_NUMBER = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
PHONE = r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,5}\)?){2,5}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
CARD = r"[0-9](?:[ -]?[0-9]){12,18}"
ANY = rf"(?<![A-Za-z0-9._%+@-])(?:{EMAIL}|{IBAN}|{DATE}|{ADDRESS}|{TAX_NUMBER}|{CARD}|{PHONE})(?![A-Za-z0-9@]|[.-][0-9])"

#: Dates from 1900 on are permuted within this many days, as 150 times 487.
FIRST_DAY, DAY_HALVES = "1900-01-01", (150, 487)


def characters(text: Column) -> Column:
    return F.split(text, "")


def keyed_digest(key: str, turn: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat(F.lit(f"{key}:"), turn.cast("string"), F.lit(":"), half.cast("string")), 256)


def hex_number(digest: Column, start: Column, length: int) -> Column:
    return F.conv(F.substring(digest, start, F.lit(length)), 16, 10).cast("long")


def shifted(text: Column, digest: Column) -> Column:
    """The text with each digit and letter moved within its kind by an amount from the digest."""

    def move(c: Column, i: Column) -> Column:
        by = hex_number(digest, i % 32 * 2 + 1, 2)
        turned = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + by) % size)
        return F.when(c.between("0", "9"), turned("0", 10)).when(c.between("a", "z"), turned("a", 26)).when(c.between("A", "Z"), turned("A", 26)).otherwise(c)

    return F.array_join(F.transform(characters(text), move), "")


def permuted_text(text: Column, key: str) -> Column:
    """A keyed permutation of the texts that have digits and letters in the same places."""
    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), middle).alias("a"), F.substring(text, middle + 1, F.length(text)).alias("b"))

    def turn(x: Column, i: Column) -> Column:
        return F.struct(x["b"].alias("a"), shifted(x["a"], keyed_digest(key, i, x["b"])).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda x: F.concat(x["a"], x["b"]))


def permuted_number(number: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed permutation of the numbers from 0 up to the product of ``sizes``."""
    first, second = sizes
    halves = F.struct(F.floor(number / second).cast("long").alias("a"), (number % second).cast("long").alias("b"))

    def turn(x: Column, i: Column) -> Column:
        by = lambda half: hex_number(keyed_digest(key, i, half), F.lit(1), 12)
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, (x["a"] + by(x["b"])) % first).otherwise(x["a"]).alias("a"), F.when(odd, x["b"]).otherwise((x["b"] + by(x["a"])) % second).alias("b")
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda x: x["a"] * second + x["b"])


def filled_in(notation: Column, values: Column, kind: str) -> Column:
    """The notation with its characters of a ``kind`` replaced one by one by those of ``values``."""

    def place(x: Column, c: Column) -> Column:
        own = c.rlike(kind)
        return F.struct(F.concat(x["out"], F.when(own, F.substring(values, x["at"], F.lit(1))).otherwise(c)).alias("out"), (x["at"] + own.cast("int")).alias("at"))

    return F.aggregate(characters(notation), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), place, lambda x: x["out"])


def check_sum(digits: Column) -> Column:
    """The card check sum of digits whose last one is the check digit; valid numbers give 0."""

    def counted(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(characters(F.reverse(digits)), counted), F.lit(0), lambda x, c: x + c) % 10


def account_remainder(account: Column) -> Column:
    """The remainder by 97 of an account number with its first four characters moved to the end."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def next_(x: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), (x * 10 + F.ascii(c) - 48) % 97).otherwise((x * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(characters(turned), F.lit(0), next_)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match, or the match itself if it isn't a valid value of its kind."""
    is_a = lambda pattern: found.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(found, "[^0-9]", "")

    name = F.substring_index(found, "@", 1)
    email = F.concat(permuted_text(name, key), F.lit("@"), F.substring_index(found, "@", -1))

    account = F.regexp_replace(found, " ", "")
    country, inner = F.substring(account, 1, 2), permuted_text(F.substring(account, F.lit(5), F.length(account)), key)
    check = F.lpad((98 - account_remainder(F.concat(country, F.lit("00"), inner))).cast("string"), 2, "0")
    account = F.when(account_remainder(account) == 1, filled_in(found, F.concat(country, check, inner), "[A-Z0-9]")).otherwise(found)

    def date(layout: str) -> Column:
        day = F.datediff(F.to_date(F.try_to_timestamp(found, F.lit(layout))), F.lit(FIRST_DAY).cast("date"))
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, DAY_HALVES, key).cast("int"))
        return F.when(day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1), F.date_format(moved, layout)).otherwise(found)

    dates = F.when(F.contains(found, F.lit("-")), date("yyyy-MM-dd")).when(F.contains(found, F.lit("/")), date("dd/MM/yyyy")).otherwise(date("dd.MM.yyyy"))

    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = permuted_number(F.aggregate(parts, F.lit(0).cast("long"), lambda x, p: x * 256 + p), (1 << 16, 1 << 16), key)
    places = F.array(*(F.lit(1 << s).cast("long") for s in (24, 16, 8, 0)))
    address = F.array_join(F.transform(places, lambda p: (F.floor(number / p) % 256).cast("string")), ".")
    address = F.when(F.forall(parts, lambda p: p < 256), address).otherwise(found)

    # A card keeps its first digit, which names the kind of issuer, and gets a new check digit.
    payload = F.concat(F.substring(digits, 1, 1), permuted_text(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
    last = ((10 - check_sum(F.concat(payload, F.lit("0")))) % 10).cast("string")
    card = F.when(check_sum(digits) == 0, filled_in(found, F.concat(payload, last), "[0-9]")).otherwise(found)

    # A phone number keeps its country code.
    code = F.regexp_extract(found, r"^\+([0-9]{1,3})(?![0-9])", 1)
    phone = filled_in(found, F.concat(code, permuted_text(F.substring(digits, F.length(code) + 1, F.length(digits)), key)), "[0-9]")

    return (
        F.when(F.contains(found, F.lit("@")), email)
        .when(is_a(IBAN), account)
        .when(is_a(DATE), dates)
        .when(is_a(ADDRESS), address)
        .when(is_a(CARD) & ~is_a(TAX_NUMBER), card)
        .otherwise(phone)
    )


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The documents with personal values in their texts replaced, and ``n_replaced``.

    Covers e-mail names, international bank accounts, dates (``yyyy-MM-dd``, ``dd.MM.yyyy``
    and ``dd/MM/yyyy`` from 1900 to 2099), IPv4 addresses, tax numbers (``ddd-dd-dddd``), card and
    phone numbers. Numbers that fail their check stay as they are. Null and empty texts
    stay so, with nothing replaced; other columns and repeated rows are kept, but for a
    column ``n_replaced``, which is replaced.
    """
    text = F.col(text_column)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), 0))
    marked = docs.withColumns({"__found": F.coalesce(found, F.array().cast("array<string>"))})
    marked = marked.withColumn("__new", F.transform("__found", lambda m: pseudonym(m, key)))
    between = F.split(text, ANY, -1)
    rewritten = F.array_join(F.zip_with(between, "__new", lambda b, m: F.concat(b, F.coalesce(m, F.lit("")))), "")
    replaced = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda x: x)).cast("long")
    changed = marked.withColumns({text_column: F.when(F.size("__found") > 0, rewritten).otherwise(text), "n_replaced": replaced})
    return changed.drop("__found", "__new")


def run_pseudonymise(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal values replaced. The key here is an example; use a secret one."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key="example key")
