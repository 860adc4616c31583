"""Personal data replaced by surrogates that keep type, format, gender and script.

The same value gets the same surrogate everywhere, under a secret key, and two
values never share one: surrogates of the whole corpus are checked against each
other and against all real values, and those that clash are drawn anew.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize

# Given names by script and gender. A name is replaced by another of its row.
GIVEN_NAMES = {
    "latin_f": (
        "Anna Clara Elena Emma Julia Laura Maria Marie Nora Olivia Sarah Sophie Jennifer Mary Patricia Linda "
        "Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Emily Donna "
        "Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley "
        "Anne Ann Brenda Pamela Nicole Helen Samantha Katherine Catherine Christine Rachel Carolyn Janet "
        "Diane Heather Julie Joyce Kelly Christina Joan Evelyn Judith Megan Alice Jane Martha Hannah "
        "Jacqueline Lucy Ellen Fiona Claire Charlotte Isabelle Camille Chloé Céline Nathalie Valérie Sylvie "
        "Françoise Monique Brigitte Aurélie Émilie Hélène Élodie Juliette Léa Manon Pauline Mathilde Sabine "
        "Petra Monika Ursula Claudia Katharina Susanne Heike Renate Ingrid Gisela Anja Katja Silke Birgit "
        "Greta Johanna Lena Carmen Ana Isabel Lucía Marta Cristina Pilar Teresa Rosa Beatriz Raquel Sofía "
        "Paula Alicia Silvia Inés María Francesca Giulia Chiara Valentina"),
    "latin_m": (
        "Adam Daniel David James John Lucas Martin Michael Paul Peter Robert Thomas William Richard Joseph "
        "Charles Christopher Matthew Anthony Donald Steven Andrew Kenneth George Joshua Kevin Brian Edward "
        "Ronald Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott "
        "Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Henry "
        "Douglas Nathan Zachary Kyle Walter Harold Jeremy Ethan Carl Keith Roger Gerald Arthur Albert Philip "
        "Simon Oliver Harry Hugh Ian Alan Neil Graham Mark Jean Pierre Michel Philippe Nicolas Julien Laurent "
        "François Jacques Antoine Guillaume Olivier Christophe Sébastien Frédéric Stéphane Jérôme Étienne "
        "Mathieu Louis Hugo Marcel Hans Jürgen Klaus Wolfgang Stefan Andreas Markus Matthias Uwe Bernd Dieter "
        "Günter Heinz Karl Friedrich Johannes Tobias Florian Sebastian Felix Jan José Juan Carlos Luis Miguel "
        "Javier Antonio Manuel Francisco Pedro Pablo Diego Fernando Alejandro Sergio Jorge Rafael Álvaro "
        "Andrés Enrique Ramón Giovanni Marco Giuseppe Matteo Lorenzo"),
    "cyrillic_f": "Анна Галина Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "cyrillic_m": "Алексей Андрей Борис Дмитрий Иван Михаил Николай Олег Павел Сергей",
    "greek_f": "Αθηνά Άννα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία Χριστίνα",
    "greek_m": "Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παύλος Πέτρος",
}
TITLES = ("Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Doctor|Sir|Herrn|Herr|Frau|Mme|Mlle|Monsieur|Madame|Docteur|Señorita|Señora|Señor|"
          "Sra|Sr|Doctora|Г-н|Г-жа|Κύριος|Κυρία")
# Capitalised words that follow a title or given name without being a surname.
NO_SURNAMES = ("The|And|But|He|She|It|They|We|You|In|On|At|For|Of|To|Is|Was|Der|Die|Das|Und|Ich|Sie|Er|Le|Les|Et|Il|Elle|El|Los|Las|"
               "President|Minister|Chairman|Speaker|Street|Road|Avenue|University|College|Hospital|Island")
# Syllables that surrogate surnames are built from, by script.
SYLLABLES = {
    "latin": "ba be da do fa ga hol ka ke la lin ma mer na no pa ra ro sa ter va vel wen zi",
    "cyrillic": "ба ве го да ко ла ли ма ме на но па ра ро са та ти ви зо лу",
    "greek": "βα γα δα θε κα λα λο μα με να νι πα ρα ρο σα τα το φι χα ξε",
}
_ALL_GIVEN = "|".join(GIVEN_NAMES.values()).replace(" ", "|")
_WORD = r"\p{L}\p{N}"
# What each kind looks like; where several match at one place, the first is taken.
PATTERNS = {
    "email": rf"(?<![{_WORD}._%+-])[{_WORD}._%+-]{{1,64}}@[{_WORD}-]{{1,63}}(?:\.[{_WORD}-]{{1,63}})++",
    "ip": r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{N}]|\.\d)",
    "iban": rf"(?<![{_WORD}])[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?![{_WORD}])",
    "card": rf"(?<![{_WORD}])(?:\d[ -]?){{12,18}}\d(?![{_WORD}])",
    "national_id": rf"(?<![{_WORD}])\d{{3}}-\d{{2}}-\d{{4}}(?![{_WORD}])",
    "phone": (rf"(?<![{_WORD}])(?:\+(?:\d(?: ?\(|\) ?|[ ./-])?){{7,14}}\d"  # any country's, with its code
              r"|(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
              r"|0\d(?<gap>[ .-])\d\d(?:\k<gap>\d\d){3}"  # 01 23 45 67 89
              r"|(?:0\d{2,4}|\(0\d{1,4}\))[ /-]{1,2}\d{3,4}[ -]?\d{3,5}"  # 030 12345678, 020 7946 0958
              rf"|[6-9]\d\d(?: \d{{3}} \d{{3}}| \d\d \d\d \d\d))(?![{_WORD}])"),  # 912 345 678
}
VALUES = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A quick look that passes every text with one of these values.
HINT = r"@|\d(?: ?\(|\) ?|[ ./-])?\d"
# Repeated groups are possessive (++, *+): they never give back a match, so they need no stack for long repetitions.
_PART = (rf"(?!(?:{NO_SURNAMES})(?![{_WORD}]))\p{{Lu}}(?:\p{{L}}++(?:['’-]\p{{Lu}}\p{{L}}++(?![{_WORD}]))*+"
         rf"|['’]\p{{Lu}}\p{{L}}++)(?![{_WORD}])")
_NEXT = rf"(?: (?:\p{{Lu}}\.|(?:van|von|der|den|de|da|del|della|di|du|dos|la|le)(?![{_WORD}])))*+ "
_TITLE, _GIVEN = (rf"(?:{words})(?![{_WORD}])" for words in (TITLES, _ALL_GIVEN))
# All words after a title; or given names, two at least or with the word after them.
NAME = (rf"(?=\p{{Lu}})(?<![{_WORD}])(?:{_TITLE}\.?(?: {_TITLE}\.?)*+{_NEXT}{_PART}(?:{_NEXT}{_PART}){{0,2}}"
        rf"|{_GIVEN}(?:(?:[ -]{_GIVEN})++(?:{_NEXT}{_PART})?|{_NEXT}{_PART}))")
ROUNDS = 40  # after some rounds surrogates grow longer, so this many are never needed


def kind_of(value: Column) -> Column:
    """The kind of a detected value."""
    digits = F.length(F.regexp_replace(value, r"\D", ""))
    return (F.when(value.contains("@"), "email")
            .when(value.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ip")
            .when(value.rlike(r"^[A-Z]{2}\d{2}"), "iban")
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "national_id")
            .when((digits >= 13) & ~value.startswith("+"), "card")
            .when(digits > 0, "phone")
            .when(value.isin(_ALL_GIVEN.split("|")), "given")
            .otherwise("surname"))


def _drawn(seed: Column, index: Column | int, size: int) -> Column:
    """A number below ``size``: the ``index``-th that a keyed digest (128 hex digits) yields."""
    at = F.lit(index) if isinstance(index, int) else index
    return F.conv(F.substr(seed, F.pmod(at * 4, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int") % size


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a lower-case value. Later attempts give others; from the eighth on they grow longer."""
    seed = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, attempt.cast("string")), 512)
    longer = F.when(attempt >= 8, F.substr(F.translate(seed, "abcdef", "123456"), F.lit(1), attempt - 7)).otherwise("")

    def letters(text: Column, keep: int = 0) -> Column:
        """Digits become digits, letters letters of the script; the rest and the first ``keep`` characters stay."""
        script = (F.when(text.rlike(r"\p{IsCyrillic}"), F.lit("абвгдежзиклмнопрстуф"))
                  .when(text.rlike(r"\p{IsGreek}"), F.lit("αβγδεζηθικλμνξοπρστυ")).otherwise("abcdefghijklmnoprstu"))
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: (
            F.when(i < keep, c)
            .when(c.rlike(r"\d"), _drawn(seed, i, 10).cast("string"))
            .when(c.rlike(r"\p{L}"), F.substr(script, _drawn(seed, i, 20) + 1, F.lit(1))).otherwise(c))), "")

    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    host = F.substr(F.sha2(F.concat_ws("\u0001", F.lit(key), F.lit("domain"), domain), 256), F.lit(1), F.lit(8))
    octets = F.concat_ws(".", *((1 + _drawn(seed, i, 254)).cast("string") for i in range(4)))
    syllables = F.coalesce(*(F.when(value.rlike(rf"\p{{Is{script.capitalize()}}}"), F.array(*map(F.lit, parts.split())))
                             for script, parts in SYLLABLES.items()), F.array(*map(F.lit, SYLLABLES["latin"].split())))
    surname = F.array_join(F.transform(F.sequence(F.lit(0), 2 + F.floor(attempt / 2).cast("int")), lambda i: F.get(
        syllables, F.conv(F.substr(seed, i * 4 + 1, F.lit(4)), 16, 10).cast("int") % F.size(syllables))), "")
    given = value
    for names in GIVEN_NAMES.values():  # each takes the next one's place in a keyed order: distinct names stay distinct
        row = sorted(names.lower().split(), key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        given = F.when(value.isin(row), F.element_at(F.create_map(*(
            F.lit(x) for pair in zip(row, row[1:] + row[:1]) for x in pair)), value)).otherwise(given)
    return (F.when(kind == "email", F.concat(letters(local), longer, F.lit("@h"), host, F.lit(".example.com")))
            .when(kind == "ip", octets)
            .when(kind == "iban", F.concat(letters(value, keep=2), longer))
            .when(kind == "given", given)
            .when(kind == "surname", surname)
            .otherwise(F.concat(F.when(value.startswith("+"), letters(value, keep=2)).otherwise(letters(value)), longer)))


def assign(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, value): no two of a kind alike, none a real value.

    Each round, every surrogate claimed goes to the earliest claim, and values
    left without one draw again. Given names only change places with each other,
    so they need no check.
    """
    claims = materialize(values.distinct().withColumn("attempt", F.lit(0))
                         .withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)), "claims")
    for _ in range(ROUNDS):
        claimed = claims.select("kind", F.col("surrogate").alias("name"), F.struct("attempt", "value").alias("claim"))
        real = claims.where("kind != 'given'").select("kind", F.col("value").alias("name"), F.lit(None).alias("claim"))
        won = (claimed.unionAll(real.select("kind", "name", F.col("claim").cast(claimed.schema["claim"].dataType)))
               .groupBy("kind", "name").agg(F.min("claim").alias("claim"), F.count("*").alias("all"),
                                            F.count("claim").alias("claims"))
               .where(F.col("all") == F.col("claims")).select("kind", "claim.value"))
        lost = claims.join(won, ["kind", "value"], "left_anti").select("kind", "value").withColumn("lost", F.lit(True))
        lost = materialize(lost, "clashes")
        if lost.isEmpty():
            return claims
        claims = materialize(
            claims.join(lost, ["kind", "value"], "left")
            .withColumn("attempt", F.col("attempt") + F.coalesce(F.col("lost").cast("int"), F.lit(0)))
            .withColumn("surrogate", F.when(F.col("lost"), surrogate(
                F.col("kind"), F.col("value"), F.col("attempt"), key)).otherwise(F.col("surrogate"))).drop("lost"), "claims")
    raise RuntimeError(f"surrogates still clash after {ROUNDS} rounds")


def patterns(text: Column) -> Column:
    """What to replace in a text: all values, and each word of the names it holds, wherever else it stands alone."""
    names = F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), lambda name: F.regexp_extract_all(
        F.regexp_replace(name, rf"^(?:(?:{TITLES})\.? )++", ""), F.lit(_PART), F.lit(0)))
    words = F.sort_array(F.array_distinct(F.flatten(names)), asc=False)  # a double name before its first half
    return F.when(F.size(words) > 0, F.concat(F.lit(rf"{VALUES}|(?=\p{{Lu}})(?<![{_WORD}])(?:"), F.array_join(words, "|"),
                                              F.lit(rf")(?![{_WORD}])"))).otherwise(VALUES)


def _cased(surrogate: Column, value: Column) -> Column:
    return (F.when((value == F.upper(value)) & (value != F.lower(value)), F.upper(surrogate))
            .when(value.rlike(r"^\p{Lu}"), F.initcap(surrogate)).otherwise(surrogate))


def pseudonymise(df: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replace personal data in ``text`` and add the number of replacements as ``count``.

    Rows without personal data keep their text as it is, null included, and never
    move. Values are compared in lower case; the surrogate takes the value's case.
    A name found once is replaced in the whole text, also where only a part of it stands.
    Other columns stay, whatever they hold; repeated rows stay repeated.
    """
    personal = F.coalesce(F.when(F.col(text).rlike(HINT), F.col(text).rlike(VALUES)).otherwise(False)
                          | F.col(text).rlike(NAME), F.lit(False))
    clean = df.where(~personal).withColumn(count, F.lit(0).cast("long"))
    marked = materialize(df.where(personal).select(F.struct(*df.columns).alias("row"), patterns(F.col(text)).alias("pattern")),
                         "patterns")
    body = F.col(f"row.`{text}`")
    dirty = materialize(marked.select("row", F.regexp_extract_all(body, F.col("pattern"), F.lit(0)).alias("values"),
                                      F.split(body, F.col("pattern"), -1).alias("gaps"),
                                      F.monotonically_increasing_id().alias("at")), "personal")
    mentions = dirty.select("at", F.posexplode("values").alias("place", "shown")).select(
        "at", "place", "shown", kind_of(F.col("shown")).alias("kind"), F.lower("shown").alias("value"))
    names = assign(mentions.select("kind", "value"), key)
    parts = (mentions.join(names, ["kind", "value"]).groupBy("at")
             .agg(F.array_sort(F.collect_list(F.struct("place", _cased(F.col("surrogate"), F.col("shown")).alias("new"))))
                  .alias("parts")))
    rebuilt = F.array_join(F.zip_with("gaps", "parts.new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    rewritten = dirty.join(parts, "at").select(
        *(rebuilt.alias(c) if c == text else F.col(f"row.`{c}`") for c in df.columns if c != count),
        F.size("values").cast("long").alias(count))
    return rewritten.unionByName(clean)
