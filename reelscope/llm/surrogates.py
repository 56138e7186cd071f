"""Replacing personal data with keyed surrogates of the same type and format.

Each mention is reduced to the entities behind it, so that a telephone number is
the same with or without its country code. Given name and surname are entities of
their own: a person named again by surname alone keeps it. An entity's surrogate
follows from a secret key, the same in every document and run. Entities whose
surrogates collide with each other or with a real entity draw again until all are
distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Titles before a name, by the gender that the surrogate keeps.
TITLES = {
    "f": "Mrs|Ms|Miss|Madame|Mme|Mademoiselle|Mlle|Frau|Señora|Sra|Señorita|Srta|Signora|Госпожа",
    "m": "Mr|Monsieur|Herr|Señor|Sr|Signor|Господин",
    "n": "Mx|Dr|Doctor|Doktor|Prof|Professor|Доктор|Профессор",
}
TITLE = f"(?:{'|'.join(TITLES.values())})"
#: One title or several, as in Frau Dr.
BEFORE_NAME = rf"{TITLE}(?:\.? {TITLE})*\.? "
PARTICLE = "(?:von|vom|van|der|den|de|del|della|di|da|do|dos|das|du|la|le|zu|zum|zur|ten|ter|bin|ibn|bint|al|el|af|av|y)"
#: Capitalised words that follow a name but belong to the next clause.
NOT_NAMES = (
    "A|An|And|As|At|But|By|For|From|He|Her|His|I|If|In|It|Later|My|No|Not|Now|On|Or|She|So|That|The|Then|They|This|To|Today|Tomorrow|We|When|With|Yes|Yesterday|You|"
    "Aber|Am|Auf|Das|Dann|Der|Die|Er|Es|Gestern|Heute|Ich|Im|Sie|Und|Wir|El|Ella|En|Hoy|Los|Pero|Un|Una|Y|Elle|Et|Hier|Il|Je|Les|Mais|Nous|"
    "В|Вчера|И|Мы|На|Но|Он|Она|Потом|Сегодня|Я"
)
#: A capitalised word of a name, without the ending of a possessive.
WORD = rf"(?!(?:{NOT_NAMES})(?!\p{{L}}))\p{{Lu}}(?:\p{{L}}|['’-](?!s(?!\p{{L}}))\p{{L}})+"
#: Given names by gender and script, and the syllables and endings of surnames.
GIVEN = {
    "f": "Anna Clara Emma Helen Irene Julia Laura Maria Nora Olivia Paula Rosa Sofia Teresa Vera Wanda",
    "m": "Adam Bruno David Emil Felix Hugo Ivan Jonas Karl Leo Martin Oscar Paul Robert Simon Victor",
    "n": "Alex Andrea Ariel Casey Charlie Dana Eden Jordan Kim Lee Morgan Noel Robin Sam Sascha Taylor",
    "fc": "Анна Вера Дарья Елена Ирина Клара Лариса Мария Нина Ольга Раиса Софья Тамара Ульяна Юлия Яна",
    "mc": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Юрий",
    "nc": "Валя Вася Валера Геля Женя Мика Миша Ника Паша Рени Саша Слава Стася Тоша Шура Яника",
}
SYLLABLES = {"": "ba be do fa gra hol ka lin mar nel or pe ros sten tor wil", "c": "ба ве го да зи ка ло ма не по ра со ту фе хо ши"}
ENDINGS = {"": "ley", "c": "нов"}
#: What Cyrillic surnames of women end with.
FEMININE = "а"
#: Numbers of three, three and four digits; any with a country code; in pairs, or behind an area code, with a leading zero.
TEN_DIGITS = r"(?<![\d+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
INTERNATIONAL = r"(?<![\d+])\+\d(?:[ ./-]?[()]?[ ./-]?\d){7,14}(?!\d)"
PAIRS = r"(?<![\d+.,-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?!\d)"
AREA_CODE = r"(?<![\d+.,-])(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4}(?!\d)"
#: Country codes, so that a number is the same without its own.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What a mention of each kind looks like. Alternatives are tried in this order, each from the start of a word or number.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip6": r"(?<![\w:])(?=[^\s]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "ip": r"(?<![\d.])(?<![Vv]ersion )(?<![Rr]elease )(?<!\b[Vv])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "iban": r"(?<![A-Za-z\d])[A-Z]{2}\d{2}(?:(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?|(?: ?\d{4}){2} ?\d{3})(?![A-Za-z\d])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{3,4}(?!\d)",
    "phone": f"(?:{TEN_DIGITS}|{INTERNATIONAL}|{PAIRS}|{AREA_CODE})",
    "name": rf"(?<!\p{{L}}){BEFORE_NAME}(?:(?:\p{{Lu}}\.|\p{{Lu}}(?= \p{{Lu}})|{PARTICLE}|{WORD}) )*{WORD}",
}
ANY = "|".join(PATTERNS.values())
PHONE_DIGITS = 10
#: The last digits of a telephone number, which are replaced.
DRAWN_DIGITS = 7


def kind_of(mention: Column) -> Column:
    kind = F.lit("name")
    for name in ("phone", "card", "ssn", "iban", "ip", "ip6", "email"):
        kind = F.when(F.rlike(mention, F.lit(f"^(?:{PATTERNS[name]})$")), name).otherwise(kind)
    return kind


def digits_of(mention: Column) -> Column:
    return F.regexp_replace(mention, r"\D", "")


def is_feminine(mention: Column) -> Column:
    return F.rlike(mention, F.lit(rf"^(?:{TITLES['f']})[. ]"))


def is_cyrillic(mention: Column) -> Column:
    return F.rlike(mention, F.lit(r" [^ ]*\p{IsCyrillic}[^ ]*$"))


def name_of(mention: Column) -> Column:
    return F.regexp_replace(mention, f"^{BEFORE_NAME}", "")


def national_number(mention: Column) -> Column:
    """The digits of a telephone number without country code and leading zero."""
    digits = digits_of(mention)
    own = F.when(F.startswith(mention, F.lit("+")), F.regexp_replace(digits, f"^{COUNTRY}0?", "")).otherwise(F.regexp_replace(digits, "^0", ""))
    return F.when(F.rlike(mention, F.lit(f"^{TEN_DIGITS}$")), F.right(digits, F.lit(PHONE_DIGITS))).otherwise(own)


def entities_of(mention: Column, kind: Column) -> Column:
    """What mentions of the same entity share, as ``array<struct<part, entity>>``: one for each word of a name, else one.

    A given name or initial begins with its title's gender and, if Cyrillic, a c; a
    surname with the c only. Particles such as von are no one's own.
    """
    script = F.when(is_cyrillic(mention), "c").otherwise("")
    gender = F.when(is_feminine(mention), "f").when(F.rlike(mention, F.lit(rf"^(?:{TITLES['n']})[. ]")), "n").otherwise("m")
    form = F.concat(gender, script)
    written = F.split(name_of(mention), " ")
    words = F.transform(written, F.lower)
    surname = F.when(is_feminine(mention) & (script == "c"), F.regexp_replace(F.element_at(words, -1), f"{FEMININE}$", "")).otherwise(F.element_at(words, -1))
    entity = lambda part, value: F.struct(part.alias("part"), value.alias("entity"))
    last = entity(F.lit("surname"), F.concat(script, F.lit(":"), surname))
    plain = F.when(kind.isin("email", "ip6"), F.lower(mention)).when(kind == "ip", mention).when(kind.isin("card", "iban", "ssn"), digits_of(mention)).otherwise(national_number(mention))
    others = F.transform(
        F.slice(written, F.lit(1), F.size(written) - 1),
        lambda w: entity(F.when(F.rlike(w, F.lit(r"^\p{Ll}")), "particle").otherwise("given"), F.concat(form, F.lit(":"), F.lower(F.regexp_replace(w, r"\.$", "")))),
    )
    return F.when(kind != "name", F.array(entity(kind, plain))).otherwise(F.concat(others, F.array(last)))


def draw(digest: Column, at: int, most: int) -> Column:
    """A number below ``most`` from a place of the hexadecimal digest."""
    return (F.conv(F.substring(digest, 1 + at, 6), 16, 10).cast("int") % most).cast("int")


def spell(choices: str, digest: Column, count: Column, between: str = "") -> Column:
    """So many of the 16 choices, one for each digit of the hexadecimal digest."""
    words = F.array(*map(F.lit, choices.split()))
    return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: words[F.conv(F.substring(digest, i, F.lit(1)), 16, 10).cast("int")]), between)


def surrogate_of(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """A replacement for the entity, drawn anew for each attempt."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, attempt.cast("string")), 256)
    numbers = F.translate(digest, "abcdef", "294750")
    # Every letter of a mailbox gets another letter, every digit another digit; later attempts add letters.
    mailbox = F.substring_index(entity, "@", 1)
    spelled = F.array_join(
        F.transform(
            F.split(mailbox, ""),
            lambda c, i: F.when(F.rlike(c, F.lit(r"\d")), F.substring(numbers, i % 60 + 1, F.lit(1)))
            .when(F.rlike(c, F.lit(r"\p{L}")), F.translate(F.substring(digest, i % 60 + 1, F.lit(1)), "0123456789", "ghiklmnopr"))
            .otherwise(c),
        ),
        "",
    )
    more = F.substring(F.translate(digest, "0123456789", "ghiklmnopr"), F.lit(40), F.least(attempt * 2, F.lit(20)))
    octets = F.concat_ws(".", *((draw(digest, 6 * n, 254) + 1).cast("string") for n in range(4)))
    # Names grow with the attempts, so that there are enough for any number of people.
    name, form = F.lit(None), F.substring_index(entity, ":", 1)
    for given, choices in GIVEN.items():
        name = F.when((kind == "given") & (form == given), spell(choices, digest, attempt + 1, "-")).otherwise(name)
    for script, syllables in SYLLABLES.items():
        surname = F.initcap(F.concat(spell(syllables, digest, attempt + 3), F.lit(ENDINGS[script])))
        name = F.when((kind == "surname") & (form == script), surname).otherwise(name)
    return (
        F.when(kind == "email", F.concat(spelled, more, F.lit("@example.org")))
        .when(kind == "ip", octets)
        .when(kind == "ip6", F.concat_ws(":", F.lit("2001:db8"), *(F.substring(digest, 1 + 4 * n, 4) for n in range(6))))
        .when(kind.isin("card", "iban", "ssn"), F.concat(F.left(entity, F.lit(1)), F.substring(numbers, F.lit(1), F.length(entity) - 1)))
        .when(kind == "phone", F.concat(F.left(entity, F.length(entity) - DRAWN_DIGITS), F.substring(numbers, F.lit(1), F.least(F.length(entity), F.lit(DRAWN_DIGITS)))))
        .otherwise(name)
    )


def in_format(mention: Column, kind: Column, parts: Column) -> Column:
    """The surrogates, by position, written as the mention was: its separators, country code, title, initials and capitals."""
    surrogate = parts[0]
    digits = F.concat(F.left(digits_of(mention), F.length(digits_of(mention)) - F.length(surrogate)), surrogate)
    filled = F.array_join(
        F.transform(
            F.split(mention, ""),
            lambda c, i: F.when(F.rlike(c, F.lit(r"\d")), F.substring(digits, F.length(digits_of(F.substring(mention, F.lit(1), i + 1))), F.lit(1))).otherwise(c),
        ),
        "",
    )
    cased = lambda original, new: F.when(original == F.upper(original), F.upper(new)).otherwise(new)
    words = F.transform(
        F.split(name_of(mention), " "),
        lambda w, i: F.when(F.rlike(w, F.lit(r"^\p{Lu}\.?$")), F.concat(F.left(parts[i], F.lit(1)), F.substring(w, 2, 1))).otherwise(F.coalesce(parts[i], w)),
    )
    name = F.concat(F.array_join(words, " "), F.when(is_feminine(mention) & is_cyrillic(mention), FEMININE).otherwise(""))
    titled = F.concat(F.regexp_extract(mention, f"^{BEFORE_NAME}", 0), cased(name_of(mention), name))
    return F.when(kind.isin("card", "iban", "phone", "ssn"), filled).when(kind == "name", titled).when(kind == "email", cased(mention, surrogate)).otherwise(surrogate)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, surrogate)`` with a surrogate of its own for each distinct entity."""
    real = entities.select("kind", F.col("entity").alias("as_entity"), F.lit(True).alias("real"))
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", surrogate_of(F.col("kind"), F.col("entity"), F.col("attempt"), key)).checkpoint()
        # Whoever drew a surrogate first keeps it.
        holder = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity"))["entity"].alias("holder"))
        as_entity = F.concat(F.regexp_extract("entity", "^[fmnc]*:", 0), F.lower("surrogate"))
        judged = drawn.join(holder, ["kind", "surrogate"]).withColumn("as_entity", as_entity).join(real, ["kind", "as_entity"], "left")
        again = F.col("real").isNotNull() | (F.col("holder") != F.col("entity"))
        drawn = judged.select("kind", "entity", "surrogate", "attempt", again.alias("again")).checkpoint()
        if not drawn.where("again").head(1):
            return drawn.select("kind", "entity", "surrogate")
        drawn = drawn.select("kind", "entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def named_again(mention: Column, written: Column) -> Column:
    """The words of a name that may stand alone later, as ``array<struct<word, surrogate>>``: no initials and particles."""
    words = F.zip_with(F.split(name_of(mention), " "), F.split(name_of(written), " "), lambda word, new: F.struct(word.alias("word"), new.alias("surrogate")))
    return F.filter(words, lambda w: F.rlike(w["word"], F.lit(r"^\p{Lu}.*\p{L}{2}")))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """All rows and columns, the text with surrogates in place of personal data, plus ``n_replaced``.

    Mail and IP addresses, card, account, social security and telephone numbers, and
    names after a title are found and counted. Where a text names such a person again without
    a title, the names there are replaced too. Texts without any, null ones among them, stay as they are.
    """
    text = F.col("text")
    own = F.xxhash64(F.col(f"`{text_col}`"), *(F.col(f"`{c}`") for c, kind in docs.dtypes if kind in ("bigint", "int", "string") and c != text_col))
    keyed = docs.select(F.struct("*").alias("row"), F.col(f"`{text_col}`").alias("text"), own.alias("key"))
    mentions = (
        keyed.where(F.rlike(text, F.lit(ANY)))
        .select("key", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))).alias("mention"))
        .distinct()
        .withColumn("kind", kind_of(F.col("mention")))
        .select("*", F.posexplode(entities_of(F.col("mention"), F.col("kind"))).alias("pos", "found"))
        .select("key", "mention", "kind", "pos", "found.*")
        .where("part <> 'particle'")
        .checkpoint()
    )
    surrogates = assign_surrogates(mentions.select(F.col("part").alias("kind"), "entity").distinct(), key).withColumnRenamed("kind", "part")
    parts = F.map_from_entries(F.collect_list(F.struct("pos", "surrogate")))
    written = in_format(F.col("mention"), F.col("kind"), F.col("parts"))
    again = F.when(F.col("kind") == "name", named_again(F.col("mention"), F.col("written")))
    by_text = (
        mentions.join(surrogates, ["part", "entity"])
        .groupBy("key", "mention", "kind").agg(parts.alias("parts"))
        .select("key", "mention", "kind", written.alias("written"))
        .groupBy("key").agg(
            F.map_from_entries(F.collect_list(F.struct("mention", "written"))).alias("written"),
            F.array_distinct(F.flatten(F.collect_list(again))).alias("names"),
        )
    )
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    rebuilt = F.array_join(F.zip_with(F.split(text, ANY, -1), found, lambda gap, m: F.concat(gap, F.coalesce(F.col("written")[m], F.lit("")))), "")
    # No surrogate is the name of anyone else, so none is replaced twice.
    whole_word = lambda word: F.concat(F.lit(r"(?<!\p{L})"), word, F.lit(r"(?!\p{L})"))
    replaced = F.aggregate("names", rebuilt, lambda text, name: F.regexp_replace(text, whole_word(name["word"]), name["surrogate"]))
    new = F.when(F.col("written").isNull(), text).otherwise(replaced)
    columns = [(new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    count = F.when(F.col("written").isNull(), 0).otherwise(F.size(found)).alias("n_replaced")
    return keyed.join(by_text, "key", "left").select(*columns, count)
