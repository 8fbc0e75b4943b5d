"""Replacing personal data by surrogates that keep a text's form and its references.

E-mail and network addresses, phone, card and identity numbers, bank accounts
and titled names give way to made-up ones of the same kind and format. A name
keeps its title, and so its gender, and its script. A surrogate follows from a
secret key and the original, so one person's data stays recognisably the same
everywhere. Two originals never share a surrogate, and none is a value that
occurs in the texts: such collisions are found and drawn again.

Names get a surrogate word by word, so "Mr John Smith" and "Mr Smith" stay
related. Words of a name found with a title are also replaced where they stand
without one in the same text.

Everything is built-in Spark SQL. Only texts with personal data are joined
with their replacements.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.common import documents, stored, text_of

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Госпожа"
MALE = "Mr|Herrn|Herr|Señor|Monsieur|Господин"

TITLE = rf"(?:{FEMALE}|{MALE})\.? "
NAME = r"\p{Lu}(?!\.)[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]*+|-\p{L}[\p{L}\p{M}]*+)*+"
"""One word of a name, such as Smith, O'Brien or Anne-Marie, but no initial."""
BETWEEN = r"(?:(?:(?:\p{Lu}\.)+|van|von|der|den|de|del|la|le|di|da|du|ter|zu|bin|al) ?)*+"
"""Initials and particles before a word of a name."""

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)+\p{L}{2,}",
    "ip": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![A-Za-z\d])(?:(?:\d{4}[ -]){3}\d{4}|\d{13,19})(?![A-Za-z\d])",
    "iban": r"(?<![A-Za-z\d])[A-Z]{2}\d{2}(?: ?\d{4}){3,6}(?: ?\d{1,3})?(?![A-Za-z\d])",
    "phone": r"(?<![A-Za-z\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![A-Za-z\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "name": rf"(?<!\p{{L}}){TITLE}{BETWEEN}{NAME}(?: {BETWEEN}{NAME})*",
}
"""What each kind looks like. Where two kinds could match, the earlier one does."""

STARTS = {"email": "", "name": "(?=[MFHSГ])", "iban": r"(?=[A-Z]{2}\d)"}
ANY = "|".join(f"{STARTS.get(name, r'(?=[+(0-9])')}(?:{pattern})" for name, pattern in PATTERNS.items())
"""All kinds, each behind a quick look at its first character."""

HINT = (
    r"[@+(0-9MFHSГ](?:(?<=@)|(?<=[+(0-9])[0-9 .()-]{6}"
    r"|(?<=M)(?:rs?|s|iss|adame|me|onsieur)\b|(?<=F)rau|(?<=H)err|(?<=S)eñor|(?<=Г)оспо)"
)
"""A quick test that every text with personal data passes, so that the others skip the full patterns."""

TRIES = 4
"""Draws within a number's own length. After as many clashes again, its surrogate gets one more digit."""

MOST_TRIES = 64
"""Draws after which a format counts as full."""

SYLLABLES = "ba de ka lo mi na ra so ta vi do le ma no ri sa".split()
LATIN, CYRILLIC = "abdeiklmnorstv", "абдеиклмнорств"


def kind_of(value: Column) -> Column:
    """The first kind that the whole value has the form of; a single word is a name."""
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def number(stream: Column, place: Column) -> Column:
    """A number from 0 to 65,535 out of a hex string, by place."""
    return F.conv(F.substring(stream, 1 + place * 3 % 124, F.lit(4)), 16, 10).cast("int")


def scrambled(value: Column, stream: Column) -> Column:
    """The value with every digit and letter drawn anew, in the same case; other characters stay."""

    def draw(char: Column, place: Column) -> Column:
        n = number(stream, place)
        return (
            F.when(char.rlike(r"^\d$"), (n % 10).cast("string"))
            .when(char.rlike(r"^\p{Lu}$"), F.char(65 + n % 26))
            .when(char.rlike(r"^\p{L}$"), F.char(97 + n % 26))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), draw), "")


def with_check_digit(digits: Column) -> Column:
    """A card number whose last digit fits the others by the Luhn rule."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    plain = F.reverse(F.split(F.regexp_replace(body, r"\D", ""), ""))
    doubled = F.transform(
        plain, lambda d, i: F.when(i % 2 == 0, 2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int"))
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def new_name(name: Column, key: str, attempt: Column) -> Column:
    """A made-up word in the script of the name. Each attempt draws from 16 times as many."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), name), 512)
    syllables = F.array(*[F.lit(s) for s in SYLLABLES])
    parts = F.transform(F.sequence(F.lit(0), 3 + attempt), lambda i: F.get(syllables, number(stream, i) % len(SYLLABLES)))
    latin = F.concat(F.array_join(parts, ""), F.lit("n"))
    return F.initcap(F.when(name.rlike(r"\p{IsCyrillic}"), F.translate(latin, LATIN, CYRILLIC)).otherwise(latin))


def new_initials(text: Column, key: str) -> Column:
    """The text between the words of a name, with other initials."""
    for letters in (string.ascii_uppercase, "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"):
        turn = 1 + int(hashlib.sha256(key.encode()).hexdigest(), 16) % (len(letters) - 1)
        text = F.translate(text, letters, letters[turn:] + letters[:turn])
    return text


def words_of(name: Column) -> Column:
    return F.regexp_extract_all(F.regexp_replace(name, f"^{TITLE}", ""), F.lit(NAME), F.lit(0))


def titled(found: Column) -> Column:
    return F.filter(found, lambda value: value.rlike(f"^{TITLE}"))


def pattern_for(found: Column) -> Column:
    """All kinds, and the words of the names that were found with a title."""
    words = F.array_distinct(F.flatten(F.transform(titled(found), words_of)))
    bare = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(words, False), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(words) > 0, bare).otherwise(ANY)


def units(mentions: DataFrame, key: str) -> DataFrame:
    """What gets a surrogate of its own: each word of a name, and every other value as a whole.

    ``before`` is the text that precedes a word within its name, and ``after``
    the ending of women's names. A name without a title follows those with one.
    """
    value = F.col("value")

    def borne(titles: str) -> Column:
        return F.exists("names", lambda name: name.rlike(f"^(?:{titles})") & F.array_contains(words_of(name), value))

    title = F.regexp_extract(value, f"^{TITLE}", 0)
    named = (title != "") | value.rlike(f"^{NAME}$")
    female = F.when(title != "", value.rlike(f"^(?:{FEMALE})")).otherwise(borne(FEMALE) & ~borne(MALE))
    gaps = F.split(F.regexp_replace(value, f"^{TITLE}", ""), NAME, -1)
    ending = F.when(named & female, F.when(value.rlike(rf"\p{{IsCyrillic}}[\p{{L}}-]*$"), "а").otherwise("a")).otherwise("")
    return mentions.select(
        "of", "place", title.alias("title"), F.when(named, gaps).alias("gaps"), ending.alias("after"),
        F.posexplode(F.when(named, words_of(value)).otherwise(F.array(value))).alias("nth", "value"),
    ).select(
        "of", "place", "nth", "value", "after",
        F.concat(F.when(F.col("nth") == 0, F.col("title")).otherwise(""),
                 F.coalesce(new_initials(F.get("gaps", F.col("nth")), key), F.lit(""))).alias("before"),
    )


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    stream = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), value), 512)
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    host = F.substring(F.sha2(F.concat_ws("|", F.lit(key), domain), 256), 1, 10)
    filled = F.concat(scrambled(local, stream), F.substring(stream, F.lit(100), F.greatest(8 - F.length(local), F.lit(0))))
    octets = [(number(stream, F.lit(i)) % (222 if i == 0 else 256) + (1 if i == 0 else 0)).cast("string") for i in range(4)]
    prefix = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|[A-Z]{2})?", 0)
    more = F.repeat(F.lit("0"), F.floor(attempt / TRIES).cast("int"))
    rest = F.concat(F.substring(value, F.length(prefix) + 1, F.length(value)), more)
    return (
        F.when(kind == "email", F.concat(filled, F.lit("@h"), host, F.lit(".example")))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "card", with_check_digit(scrambled(F.concat(value, more), stream)))
        .when(kind == "name", new_name(value, key, attempt))
        .otherwise(F.concat(prefix, scrambled(rest, stream)))
    )


def assigned(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``replacement`` for distinct rows of ``value``: no two alike, and none equal to a value.

    What clashes is drawn again. Names and numbers then come from a space that
    grows with each few draws. Network addresses cannot grow: with nearly all of
    them in use the job ends with an error.
    """
    now = stored(values.select("value", kind_of(F.col("value")).alias("kind"), F.lit(0).alias("attempt")), "personal-data")
    either = F.array("value", F.when(F.col("kind") == "name", F.regexp_replace("value", "[aа]$", "")).otherwise(F.col("value")))
    taken = now.select(F.explode(F.array_distinct(either)).alias("replacement"), F.lit(True).alias("real")).distinct()
    for _ in range(MOST_TRIES):
        drawn = stored(
            now.withColumn("replacement", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)), "surrogates"
        )
        owners = drawn.groupBy("replacement").agg(F.min("value").alias("owner"), F.count("*").alias("n")).where("n > 1")
        again = (
            drawn.join(taken, "replacement", "left").join(owners, "replacement", "left")
            .where("real or value != owner").select("value", F.lit(1).alias("more"))
        )
        clashes = stored(again.distinct(), "surrogate-clashes")
        if clashes.isEmpty():
            return drawn.select("value", "replacement")
        now = drawn.join(clashes, "value", "left").select(
            "value", "kind", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")
        )
    kinds = sorted(r["kind"] for r in now.join(clashes, "value").select("kind").distinct().collect())
    raise RuntimeError(f"no surrogates left for values of these kinds: {', '.join(kinds)}")


def pseudonymised(docs: DataFrame, key: str, into: str = "text", count: str = "n_replaced") -> DataFrame:
    """The documents with surrogates in their texts, and the number of replacements.

    Texts without personal data, null texts included, stay as they are.
    Equal texts get equal replacements. Columns that have the name of a new
    one are replaced; all others stay.
    """
    others = [c for c in docs.columns if c.lower() not in (into.lower(), count.lower())]
    found = F.when(text_of().rlike(HINT), F.regexp_extract_all(text_of(), F.lit(ANY), F.lit(0)))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(found, F.array().cast("array<string>")).alias("found"))
    digest = F.sha2(F.col("doc.text"), 256)
    every = F.when(F.size(titled(F.col("found"))) > 0, F.regexp_extract_all("doc.text", pattern_for(F.col("found")), F.lit(0)))
    mentions = stored(
        rows.where(F.size("found") > 0)
        .select(digest.alias("of"), F.struct(F.coalesce(every, "found").alias("values"), titled(F.col("found")).alias("names")).alias("found"))
        .groupBy("of").agg(F.first("found").alias("found")),
        "mentions",
    ).select("of", F.col("found.names").alias("names"), F.posexplode("found.values").alias("place", "value"))
    parts = stored(units(mentions, key), "parts-of-values")
    replaced = (
        parts.join(assigned(parts.select("value").distinct(), key), "value")
        .groupBy("of", "place")
        .agg(F.sort_array(F.collect_list(F.struct("nth", F.concat("before", "replacement", "after").alias("new")))).alias("parts"))
        .groupBy("of")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.array_join("parts.new", "").alias("replacement")))).alias("new"))
    )
    gaps = F.split(F.col("doc.text"), pattern_for(F.col("found")), -1)
    text = F.array_join(
        F.zip_with(gaps, "new", lambda gap, new: F.concat(gap, F.coalesce(new.replacement, F.lit("")))), ""
    )
    keep = [F.col("doc")[c].alias(c) for c in others]
    changed = rows.withColumn("of", F.when(F.size("found") > 0, digest)).where("of is not null").join(
        stored(replaced, "replacements"), "of"
    )
    same = rows.where(F.size("found") == 0).select(*keep, F.col("doc.text").alias(into), F.lit(0).alias(count))
    return same.unionByName(changed.select(*keep, text.alias(into), F.size("new").alias(count)))


def private_texts(spark: SparkSession, folder: str, key: str = "surrogates") -> DataFrame:
    """Every document's text with personal data replaced. Pass a secret key of your own for real data."""
    return pseudonymised(documents(spark, folder), key).select("doc_id", "text", "n_replaced")
