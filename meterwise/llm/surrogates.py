"""Replace personal data in texts by surrogates of the same kind and look.

A surrogate is drawn from a keyed hash of what it replaces, so the same person,
address or number gets the same one in every text, and nobody without the key
can tell which.  Letters become letters of their case, digits digits, and marks
stay.  Names after a title become names of that gender and script, and so do
their mentions without a title in the same text.  Draws that clash are repeated
until different originals have different surrogates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.quality_rules import bound
from meterwise.llm.tables import saved

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Господин"
FEMALE_TITLES = "Mrs|Ms|Frau|Madame|Señora|Госпожа"
TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES})\.? (?:(?:Dr|Prof)\.? )*+"

# A word of a name, with inner capitals and apostrophes but without a final 's; or an initial.
NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]|['’](?!(?:s|d|ll)(?!\p{L}))(?=\p{L}))++"
NAME_PART = rf"(?:{NAME_WORD}|\p{{Lu}}\.?)"
# What may stand before a word of a name: particles, which stay, and initials.
BEFORE_WORD = (r"(?:(?:von|van|vom|zu|zur|der|den|ten|ter|de|del|della|di|da|do|dos|das|du|des|la|las|los|le|al|el|bin|ibn|ben)[ -]"
               r"|[dl]['’]|\p{Lu}\.[ -]?|(?!I )\p{Lu} (?=\p{Lu}))*")
# Endings that a mention may add to a name, as in "the Smiths" or "с Ивановым".
CASE_ENDING = "(?:s|а|у|е|ым|ом|ой)?"

IP = r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\p{N})"
CARD = r"(?<![\p{L}\p{N}])(?:\d{4}[ -]?){3}\d{1,7}(?![\p{L}\p{N}])"

# After a plus, 7 to 15 digits in groups of any length; an address or card number that follows is not part of it.
GAP = r"[\p{Zs}\p{Pd}./]"
INTERNATIONAL = rf"(?<![\p{{L}}\p{{N}}])\+\d(?:(?:(?:{GAP}?\(|\){GAP}?|{GAP})(?!{IP}|{CARD}))?\d){{6,14}}(?!\p{{N}})"

# What counts as personal data, tried in this order at each place of a text.
KINDS = {
    "email": r"(?<![\p{L}\p{N}_%+-])(?<![\p{L}\p{N}_%+-]\.)[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])",
    "ip": IP,
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\p{N})|" + INTERNATIONAL,
    "card": CARD,
    "name": rf"(?<!\p{{L}}){TITLE}(?:{BEFORE_WORD}{NAME_WORD}(?:[ -](?!{TITLE}){BEFORE_WORD}{NAME_WORD})*|\p{{Lu}}(?!\p{{L}}))",
}
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())

# Texts without a match of this, which is quickly seen, hold none of them.
HINT = rf"[@\p{{N}}]|(?:{FEMALE_TITLES}|{MALE_TITLES})\.? "

# Parts of surrogate names by script, and the endings of each gender.
SYLLABLES = {"latin": "ba be da do fe ga ka le li lo ma me mi na no ra re ri ro sa se so ta te ti to va ve vi zo",
             "cyrillic": "ба бе ва ве го да до ка ле ли ло ма ме ми на но ра ре ри ро са се со та те ти то фе зо ви ла"}
ENDINGS = {"latin": {"male": "n", "female": "na"}, "cyrillic": {"male": "н", "female": "на"}}


def parts_in(name: Column) -> Column:
    """The words and initials of a name, without its title."""
    return F.regexp_extract_all(F.regexp_replace(name, f"^{TITLE}", ""), F.lit(NAME_PART), F.lit(0))


def personal_data(names: Column) -> Column:
    """The pattern of all personal data in a text that has these ``names`` after titles."""
    words = F.array_distinct(F.filter(F.flatten(F.transform(names, parts_in)), lambda w: F.length(w) > 1))
    word = F.concat(F.lit("(?:"), F.replace(F.array_join(words, "|"), F.lit("."), F.lit("\\.")), F.lit(")"))
    mention = bound(word, lambda w: F.concat(F.lit(rf"|(?<![\p{{L}}\p{{N}}])"), w, F.lit(f"(?:[ -]{BEFORE_WORD}"), w,
                                             F.lit(rf")*(?={CASE_ENDING}(?!\p{{L}}))")))
    return F.when(F.size(words) > 0, F.concat(F.lit(ANY), mention)).otherwise(F.lit(ANY))


def with_kind(original: Column, names: Column) -> Column:
    """A found entity with its kind; names are told apart by gender, without a title by that of the first who bears them."""

    def gender(name: Column) -> Column:
        return F.when(name.rlike(rf"^(?:{FEMALE_TITLES})\.? "), "female").otherwise("male")

    bearers = bound(parts_in(original), lambda parts: F.filter(names, lambda n: F.arrays_overlap(parts_in(n), parts)))
    kind = (F.when(original.contains("@"), "email").when(original.rlike(f"^{TITLE}"), gender(original))
            .when(original.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "ip").when(original.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), "secret")
            .when(original.rlike(r"^\p{L}"), gender(F.get(bearers, F.lit(0)))).otherwise("number"))
    return F.struct(kind.alias("kind"), original.alias("original"))


def kept_start(original: Column) -> Column:
    """What stays in front: a name's title, a phone number's country code."""
    return F.regexp_extract(original, rf"^(?:{TITLE}|\+\d{{1,3}}(?={GAP}|[()]))", 0)


def replaced_rest(entity: Column) -> tuple[Column, Column]:
    """What follows the kept start, and the pattern of what is replaced as one in it: each part of a name, or all."""
    rest = F.substring(entity["original"], F.length(kept_start(entity["original"])) + 1, F.length(entity["original"]))
    return rest, F.when(entity["kind"].isin("male", "female"), NAME_PART).otherwise("(?s).+")


def parts_of(entity: Column) -> Column:
    """What is replaced as one, with the entity's kind."""
    return F.transform(F.regexp_extract_all(*replaced_rest(entity), F.lit(0)), lambda w: F.struct(entity["kind"].alias("kind"), w.alias("value")))


def filled(gaps: Column, between: Column) -> Column:
    """The ``gaps`` of a text with what comes ``between`` them."""
    return F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(between, i), F.lit("")))), "")


def draw(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of one part at an attempt; each attempt draws anew."""

    def from_digest(digest: Column) -> Column:
        def number(i: Column | int, below: int) -> Column:
            """The i-th of 32 draws; longer values mix their place into the hash."""
            return F.pmod(F.xxhash64(digest, F.lit(i) if isinstance(i, int) else i), F.lit(below)).cast("int")

        def redrawn(letters: str) -> Callable[[Column, Column], Column]:
            return lambda c, i: F.substring(F.lit(letters), number(i, len(letters)) + 1, F.lit(1))

        lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
        hexadecimal = digits + "abcdef"
        top = F.when(kind == "email", F.regexp_extract(value, r"\.\p{L}+$", 0)).otherwise("")
        body = F.split(F.substring(value, F.lit(1), F.length(value) - F.length(top)), "")
        masked = F.concat(F.array_join(F.transform(body, lambda c, i: F.when(c.rlike(r"\p{N}"), redrawn(digits)(c, i))
                          .when(c.rlike(r"\p{Lu}"), redrawn(upper)(c, i)).when(c.rlike(r"\p{L}"), redrawn(lower)(c, i)).otherwise(c)), ""), top)
        secret = F.array_join(F.transform(F.split(value, ""), redrawn(hexadecimal)), "")
        secret = F.when(value.rlike("[A-F]"), F.upper(secret)).otherwise(secret)
        address = F.concat_ws(".", *[number(i, 256).cast("string") for i in range(4)])

        def name(script: str) -> Column:
            syllables = F.split(F.lit(SYLLABLES[script]), " ")
            stem = F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.get(syllables, number(i, 30))), "")
            ending = F.when(kind == "female", ENDINGS[script]["female"]).otherwise(ENDINGS[script]["male"])
            return F.initcap(F.concat(stem, ending))

        return (F.when(kind.isin("male", "female"), F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))
                .when(kind == "ip", address).when(kind == "secret", secret).otherwise(masked))

    return bound(F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256), from_digest)


def repeated_draws(parts: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` of the parts whose first surrogate is another's, or their own value.

    ``parts`` has distinct kinds and values.  Of those that draw the same surrogate the
    smallest keeps it; the others draw again until nothing clashes with any surrogate given.
    """
    drawn = saved(parts.withColumn("attempt", F.lit(0)).withColumn("surrogate", draw(F.col("kind"), F.col("value"), F.col("attempt"), key)),
                  "surrogates")
    while True:
        first = Window.partitionBy("surrogate").orderBy("attempt", "kind", "value")
        judged = saved(drawn.withColumn("again", (F.row_number().over(first) > 1) | (F.col("surrogate") == F.col("value"))), "surrogates")
        if judged.where("again").isEmpty():
            return judged.where("attempt > 0").select("kind", "value", "attempt")
        attempt = F.col("attempt") + F.col("again").cast("int")
        drawn = judged.withColumn("attempt", attempt).withColumn(
            "surrogate", F.when(F.col("again"), draw(F.col("kind"), F.col("value"), F.col("attempt"), key)).otherwise(F.col("surrogate"))).drop("again")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``; a column of this name is replaced.

    E-mail addresses, phone and card numbers, IPv4 addresses, hexadecimal
    secrets and names after a title are replaced in whole texts, with every other
    mention of such a name in the same text.  All capitalised words after a title
    count as its name.  All else in a text, and all other columns, stay as they
    are; null stays null, with 0 replaced.  Equal rows stay equal.
    """
    names = F.when(F.col("text").rlike(TITLE), F.regexp_extract_all("text", F.lit(KINDS["name"]), F.lit(0))).otherwise(F.array().cast("array<string>"))

    def searched(rows: DataFrame) -> DataFrame:
        originals = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
        return (rows.withColumn("_names", names).withColumn("_pattern", personal_data(F.col("_names")))
                .withColumn("_entities", F.transform(originals, lambda o: with_kind(o, F.col("_names")))))

    held = saved(searched(docs.select("text")).select(F.xxhash64("text").alias("_text"), F.explode("_entities").alias("entity")).distinct(),
                 "personal_data")
    found = saved(held.select("entity").distinct().select("entity", F.explode(parts_of(F.col("entity"))).alias("part")), "personal_data")
    again = saved(repeated_draws(found.select("part.*").distinct(), key), "surrogates")
    # Only texts with a repeated draw need to know of it; they are matched by what they hold.
    holders = (held.join(found.join(again, (F.col("part.kind") == again["kind"]) & (F.col("part.value") == again["value"]))
                         .select("entity", "kind", "value", "attempt"), "entity")
               .groupBy("_text").agg(F.map_from_entries(F.collect_set(F.struct(
                   F.concat_ws("|", "kind", "value"), "attempt"))).alias("_attempts")))
    holders = saved(holders, "surrogates")

    def surrogate(entity: Column) -> Column:
        def part(p: Column) -> Column:
            attempt = F.coalesce(F.try_element_at("_attempts", F.concat_ws("|", p["kind"], p["value"])), F.lit(0))
            return bound(attempt, lambda a: draw(p["kind"], p["value"], a, key))
        return F.concat(kept_start(entity["original"]), bound(F.transform(parts_of(entity), part), lambda parts: filled(
            F.split(*replaced_rest(entity), -1), parts)))

    counted = searched(docs.drop("n_replaced")).withColumn("_text", F.xxhash64("text")).join(holders, "_text", "left")
    rewritten = bound(F.transform("_entities", surrogate), lambda surrogates: filled(F.split("text", F.col("_pattern"), -1), surrogates))
    text = F.when(F.size("_entities") > 0, rewritten).otherwise(F.col("text"))
    return (counted.withColumn("text", text).withColumn("n_replaced", F.coalesce(F.size("_entities"), F.lit(0)).cast("long"))
            .withColumn("n_replaced", F.greatest("n_replaced", F.lit(0))).select(*docs.drop("n_replaced").columns, "n_replaced"))
