"""Personal data replaced by made-up data of the same kind and form.

Found are e-mail addresses, IPv4 addresses, phone numbers, card and social
security numbers, access keys, values given to a token, key or password, and
names after a title, with further mentions of them in the same document. Each gets a surrogate from a keyed hash: the same value
always becomes the same surrogate, in every document and whatever its
punctuation or case (coreference), while two values never share one
(distinctness). The latter is checked over the whole corpus:
values whose surrogates clash with each other, or with a value that really
occurs, draw again until none do.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Señor", "Monsieur", "Господин")
COMMON_WORDS = (
    "A An The This That These Those I He She It We You They His Her Its Our My Your Their And But Or So If When While "
    "After Before In On At To For From With By As Of Not No Yes There Then "
    "Der Die Das Ein Eine Er Sie Es Wir Ihr Ich Und Aber Oder Im Am Mit Von Zu Nach "
    "El La Los Las Un Una Él Ella Ellos Y Pero En De Con Le Les Une Il Elle Ils Nous Vous Et Mais Dans "
    "Он Она Оно Они Мы Вы Я Это И А Но В На С"
).split()
"""Capitalised words that more likely start a sentence than belong to a name."""

LETTER = r"[\p{L}\p{M}]"
GAP = r"(?:[ \t\u00A0\u202F]{1,3}|[ \t]{0,3}\r?\n[ \t]{0,3})"
NAME_WORD = rf"(?:\p{{Lu}}|(?<=-)\p{{L}}){LETTER}*+(?:['’](?!s(?!{LETTER})){LETTER}++){{0,3}}"
"""One word of a name, such as Doe, McDoe or O'Doe; names with a hyphen are two."""
UNCOMMON = rf"(?!(?:{'|'.join((*COMMON_WORDS, *FEMALE_TITLES, *MALE_TITLES))})(?!{LETTER}|['’.]\p{{Lu}}))"
PARTICLES = (
    rf"(?:(?:(?:van|von|de)(?:{GAP}(?:der|den|dem|la|las|los))?|del|della|di|da|dos|du|le|la|el|al|bin|ibn){GAP})?"
    r"(?:[dl]['’])?"
)
TITLE = rf"(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.?(?:{GAP}(?:Dr|Prof)(?!{LETTER})\.?){{0,3}}{GAP}"
BETWEEN = rf"(?:-|(?<=(?<!{LETTER})\p{{Lu}})\.{GAP}?|{GAP})"
MENTION = rf"(?<!{LETTER}){UNCOMMON}(?:\p{{Lu}}\.(?={GAP}?\p{{Lu}})|(?!\p{{Lu}}(?!{LETTER}|['’])){NAME_WORD})(?![\w.%+-]*+@)"
"""A word that may mention a name found elsewhere in the document."""

SECRET_LABEL = (
    r"(?iu:password|passwd|passphrase|passcode|pwd|secret(?:[_-]?key)?|passwort|kennwort|contraseña|mot de passe|пароль)"
    r"[\"']?[ \t]{0,8}[=:][ \t]{0,8}"
)
"""What announces a secret of any length and form."""
PHONE_LABEL = r"(?<!\p{L})(?iu:phone|tel|telefon|teléfono|téléphone|телефон|mobile|cell|fax|call)[.:]{0,2} {0,2}"
CARD_OR_ID = r"(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|\d{15}|\d{3}-\d{2}-\d{4})"
COUNTRY_CODE = "(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

PATTERNS = (
    # A secret in quotes may hold spaces; one without ends before punctuation that closes a sentence.
    rf"(?=[PpSsKkCcMmПп]){SECRET_LABEL}"
    r"(?:\"[^\"\r\n]++\"|'[^'\r\n]++'|[^\s\"'](?:[^\s\"']*[^\s\"'.,;:!?)\]}])?)",
    r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"\+\d(?:[ .()/-]{0,2}\d){6,14}(?!\d)",
    rf"(?<![\d.-]){CARD_OR_ID}(?!-?\d)",
    # National numbers: 3-3-4 or 3-3-2-2 digits, an area code in parentheses, a leading 0, or any after a label.
    r"(?=[\d(])(?<![\d.,-])(?:"
    r"(?:[18][ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{2}[ .-]?\d{2}"
    r"|\(0?\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
    r"|(?=0(?:[ ./-]?\d){8})0{1,2}[1-9]\d{0,4}(?:[ ./-]?\d{2,8}){1,5}"
    rf"|(?<={PHONE_LABEL})\d(?:[ .()/-]{{0,2}}\d){{6,14}}"
    r")(?![.-]?\d)",
    r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    r"(?<=[ \"'=:])(?=[A-Za-z_/+=-]{0,40}\d)"
    r"(?<=(?i:token|api[_-]?key|access[_-]?key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?)"
    r"[A-Za-z0-9][A-Za-z0-9_/+=-]{15,}+",
    rf"(?<!\p{{L}}){TITLE}{PARTICLES}{NAME_WORD}(?:{BETWEEN}{PARTICLES}{UNCOMMON}{NAME_WORD}){{0,7}}",
)
ENTITY = "|".join(PATTERNS)

LATIN = ("bdfgklmnprstvz", "aeiou", {"female": "na", "male": "r", "family": "n"})
CYRILLIC = ("бвгдзклмнпрст", "аеиоу", {"female": "на", "male": "р", "family": "н"})
"""Consonants, vowels and endings that invented names are made of, by script."""
CROWDED = 16
"""Attempts after which a surrogate may look less like the original."""


def _chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _secret(entity: Column) -> Column:
    """The value after a secret's label, without quotes."""
    return F.regexp_replace(F.regexp_replace(entity, "^" + SECRET_LABEL, ""), "(?s)^([\"'])(.*)\\1$", "$2")


def _name_words(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(rf"(?<!{LETTER}){NAME_WORD}"), F.lit(0))


def _name_value(who: Column | str, word: Column) -> Column:
    script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    who = F.lit(who) if isinstance(who, str) else who
    return F.concat(who, F.lit("-"), script, F.lit(":"), F.initcap(F.regexp_replace(word, "’", "'")))


def entity_values(entity: Column) -> Column:
    """What an entity refers to: an array of ``kind:value``, free of case and punctuation that don't matter.

    A name gives each of its words, the last and those tied to it by a hyphen
    as family names and the others as given names, so that "Mr Doe" and "Mr
    John Doe" stay the same person.
    """
    name = F.regexp_replace(entity, "^" + TITLE, "")
    family = F.regexp_extract(name, rf"(?:{NAME_WORD}-)*+{NAME_WORD}$", 0)
    given = F.left(name, F.length(name) - F.length(family))
    gender = F.when(entity.rlike("^(?:" + "|".join(FEMALE_TITLES) + r")\b"), "female").otherwise("male")
    return (
        F.when(entity.rlike("^" + SECRET_LABEL), F.array(F.concat(F.lit("secret:"), _secret(entity))))
        .when(entity.contains("@"), F.array(F.concat(F.lit("email:"), F.lower(entity))))
        .when(entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), F.array(F.concat(F.lit("address:"), entity)))
        .when(entity.startswith("+"), F.array(F.concat(F.lit("phone:"), _digits(entity))))
        .when(entity.rlike(f"^{CARD_OR_ID}$"), F.array(F.concat(F.lit("number:"), _digits(entity))))
        .when(entity.rlike("^[0-9 ()./-]+$"), F.array(F.concat(F.lit("national:"), _digits(entity))))
        .when(entity.startswith("AKIA"), F.array(F.concat(F.lit("key:"), entity)))
        .when(~entity.contains(" "), F.array(F.concat(F.lit("secret:"), entity)))
        .otherwise(
            F.concat(
                F.transform(_name_words(given), lambda word: _name_value(gender, word)),
                F.transform(_name_words(family), lambda word: _name_value("family", word)),
            )
        )
    )


def _luhn(digits: Column) -> Column:
    """Luhn sum of a digit string, the last digit counted once."""

    def weight(char: Column, i: Column) -> Column:
        digit = char.cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.transform(F.reverse(_chars(digits)), weight), F.lit(0), lambda total, d: total + d)


def surrogate_value(name: Column, attempt: Column, key: str) -> Column:
    """A made-up value for a ``kind:value``, without its kind, drawn by a keyed hash.

    Letters stay letters and digits stay digits. Addresses have valid parts,
    phone numbers keep their country code, card numbers their first digit
    and their check sum, access keys their prefix, hexadecimal secrets their
    alphabet, e-mail addresses their top-level domain; names match gender and
    script.

    Surrogates never run out. With every further attempt a name grows by a
    syllable, a secret or e-mail address by a letter. From the fifth attempt on
    numbers give up what they keep, digit by digit, and should nearly all
    numbers of a length really occur, phone numbers get letters and addresses
    larger parts from the ``CROWDED``-th attempt on.
    """
    kind, value = F.substring_index(name, ":", 1), F.regexp_replace(name, "^[^:]*:", "")
    digest = F.sha2(F.concat_ws("\n", F.lit(key), name, attempt.cast("string")).cast("binary"), 512)

    letters_too = kind.isin("phone", "national") & (attempt >= CROWDED)
    letters = F.when((kind == "secret") & value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)

    def draw(i: Column | int, n: Column | int) -> Column:
        i = F.lit(i) if isinstance(i, int) else i
        return (F.conv(F.substring(digest, (i % 42) * 3 + 1, F.lit(3)), 16, 10).cast("int") % n).cast("int")

    def redrawn(text: Column, fixed: Column) -> Column:
        return F.array_join(
            F.transform(
                _chars(text),
                lambda c, i: F.when(i < fixed, c)
                .when(c.rlike("[0-9]"), F.when(letters_too, F.char(97 + draw(i, 26))).otherwise(draw(i, 10).cast("string")))
                .when(c.rlike("[a-z]"), F.char(97 + draw(i, letters)))
                .when(c.rlike("[A-Z]"), F.char(65 + draw(i, letters)))
                .when(c.rlike(r"\p{L}"), F.char(97 + draw(i, 26)))
                .otherwise(c),
            ),
            "",
        )

    def kept(digits: Column | int) -> Column:
        return F.greatest(digits - F.greatest(attempt - 3, F.lit(0)), F.lit(0))

    number = redrawn(value, kept(F.lit(1)))
    check = F.pmod(F.right(number, F.lit(1)).cast("int") + _luhn(value) - _luhn(number), F.lit(10))
    top = F.concat(F.lit("."), F.substring_index(value, ".", -1))
    phone = redrawn(value, kept(F.length(F.regexp_extract(value, "^" + COUNTRY_CODE, 0))))
    national = redrawn(value, kept(F.length(F.regexp_extract(value, "^(?:0+|[18](?=[0-9]{10}$))?", 0))))
    longer = F.left(F.translate(digest, "0123456789", "ghijkmnopq"), attempt)

    part = F.when(attempt < CROWDED, 254).otherwise(998)

    def invented(script: tuple) -> Column:
        consonants, vowels, endings = script
        syllables = F.transform(
            F.sequence(F.lit(0), attempt + 2),
            lambda i: F.concat(
                F.substring(F.lit(consonants), draw(2 * i, len(consonants)) + 1, F.lit(1)),
                F.substring(F.lit(vowels), draw(2 * i + 1, len(vowels)) + 1, F.lit(1)),
            ),
        )
        ending = F.lit(None).cast("string")
        for who, letters in endings.items():
            ending = F.when(kind.startswith(who), letters).otherwise(ending)
        return F.initcap(F.concat(F.array_join(syllables, ""), ending))

    return (
        F.when(kind == "email", F.concat(longer, redrawn(F.left(value, F.length(value) - F.length(top)), F.lit(0)), top))
        .when(kind == "address", F.concat_ws(".", *((1 + draw(i, part)).cast("string") for i in range(4))))
        .when(kind == "phone", phone)
        .when(kind == "number", F.concat(F.left(number, F.length(number) - 1), check.cast("string")))
        .when(kind == "key", redrawn(value, F.lit(4)))
        .when(kind == "national", national)
        .when(kind == "secret", F.concat(redrawn(value, F.lit(0)), longer))
        .when(kind.endswith("cyrillic"), invented(CYRILLIC))
        .otherwise(invented(LATIN))
    )


def surrogate_table(names: DataFrame, key: str) -> DataFrame:
    """``(name, surrogate)`` for every distinct ``name``, no surrogate used twice or equal to a real value."""
    kind = F.substring_index("name", ":", 1)
    table = names.select("name").distinct().withColumn("attempt", F.lit(0))
    while True:
        table = table.withColumn("surrogate", surrogate_value(F.col("name"), F.col("attempt"), key)).checkpoint()
        called = F.concat(kind, F.lit(":"), "surrogate")
        owners = table.groupBy(called.alias("called")).agg(F.min(F.struct("attempt", "name"))["name"].alias("owner"))
        real = table.select(F.col("name").alias("called"), F.lit(True).alias("real"))
        judged = (
            table.withColumn("called", called)
            .join(owners, "called")
            .join(real, "called", "left")
            .withColumn("clash", F.col("real").isNotNull() | (F.col("owner") != F.col("name")))
            .checkpoint()
        )
        if judged.where("clash").isEmpty():
            return table.select("name", "surrogate")
        table = judged.select("name", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _dressed(entity: Column, surrogates: Column) -> Column:
    """An entity with its values replaced and its punctuation kept."""
    found = F.transform(entity_values(entity), lambda name: F.try_element_at(surrogates, name))
    first = F.get(found, 0)
    digits = F.array_join(
        F.transform(
            _chars(entity),
            lambda c, i: F.when(
                c.rlike("[0-9]"), F.substring(first, F.length(_digits(F.substring(entity, F.lit(1), i + 1))), F.lit(1))
            ).otherwise(c),
        ),
        "",
    )
    closing = F.regexp_extract(entity, "^" + SECRET_LABEL + "([\"']?)", 1)
    label = F.regexp_extract(entity, "^" + SECRET_LABEL + "[\"']?", 0)
    title = F.regexp_extract(entity, "^" + TITLE, 0)
    gaps = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), rf"(?<!{LETTER}){NAME_WORD}", -1)
    # The full stop of an initial goes, as a whole name takes its place.
    gaps = F.transform(gaps, lambda gap: F.regexp_replace(gap, r"^\.\s*", " "))
    name = F.zip_with(gaps, found, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    return (
        F.when(entity.rlike("^" + SECRET_LABEL), F.concat(label, first, closing))
        .when(entity.rlike(r"^\+?[0-9 ()./-]+$") & ~entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), digits)
        .when(~entity.contains(" "), first)
        .otherwise(F.concat(title, F.array_join(name, "")))
    )


def _mentioned(word: Column, given: Column, surrogates: Column) -> Column:
    """The surrogate of a word that a found name has; as a given name if ``given`` and it was one. Null for others."""
    word = F.rtrim(word, F.lit("."))
    family, male, female = (
        F.try_element_at(surrogates, _name_value(who, word)) for who in ("family", "male", "female")
    )
    return F.when(given, F.coalesce(male, female, family)).otherwise(F.coalesce(family, male, female))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, plus ``n_replaced``.

    ``key`` is a secret: with it the same surrogates come out again, without
    it they can't be traced back. Texts without personal data, null and empty
    ones included, are unchanged. Rows that share a ``doc_id`` are handled
    alike; a row without one takes part as well. Other columns pass through,
    except that ``n_replaced`` is replaced.

    A name found after a title is also replaced where its document mentions
    it, or a capitalised word of it, without one. Single letters and
    ``COMMON_WORDS`` are left alone there.
    """
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    names = docs.select(
        F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.explode(F.array_distinct(found)).alias("entity")
    ).select("doc_id", F.explode(entity_values(F.col("entity"))).alias("name"))
    names = names.distinct().checkpoint()
    known = (
        names.join(surrogate_table(names, key), "name")
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "surrogate"))).alias("_surrogates"),
            F.max(F.col("name").rlike("^(?:family|male|female)-")).alias("_named"),
        )
        .withColumnRenamed("doc_id", "_id")
    )
    surrogates = F.col("_surrogates")
    pattern = F.when(F.col("_named"), f"{ENTITY}|{MENTION}").otherwise(ENTITY)
    found, between = F.col("_found"), F.col("_between")

    def replaced(entity: Column, i: Column) -> Column:
        after = _mentioned(F.get(found, i + 1), F.lit(False), surrogates)
        goes_on = F.col("_named") & F.get(between, i + 1).rlike(f"^(?:-|{GAP})$") & after.isNotNull()
        given = goes_on & (F.get(between, i + 1) != "-")
        mention = F.when(F.col("_named"), _mentioned(entity, given, surrogates))
        new = F.coalesce(mention, _dressed(entity, surrogates))
        # Words of one mention count once, at the last.
        counted = new.isNotNull() & ~(mention.isNotNull() & goes_on)
        return F.struct(F.coalesce(new, entity).alias("text"), F.coalesce(counted, F.lit(True)).alias("counted"))

    pieces = F.zip_with(between, F.col("_new.text"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    unknown = F.col("_id").isNull()
    return (
        docs.join(known, F.coalesce(docs["doc_id"], F.lit(-1)) == known["_id"], "left")
        .withColumns(
            {
                "_found": F.when(~unknown, F.regexp_extract_all("text", pattern, F.lit(0))),
                "_between": F.when(~unknown, F.split("text", pattern, -1)),
            }
        )
        .withColumn("_new", F.transform(found, replaced))
        .withColumns(
            {
                "n_replaced": F.when(unknown, 0).otherwise(F.size(F.filter("_new", lambda x: x["counted"]))).cast("bigint"),
                "text": F.when(unknown, F.col("text")).otherwise(F.array_join(pieces, "")),
            }
        )
        .drop("_id", "_surrogates", "_named", "_found", "_between", "_new")
    )
