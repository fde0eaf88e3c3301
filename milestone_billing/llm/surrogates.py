"""Personal data replaced by surrogates of the same kind and format.

Every surrogate comes from a keyed permutation of all strings of one format:
digits stay digits, letters stay letters of their script with vowels as vowels,
and marks stay in place.  Two entities therefore never share a surrogate, and
an entity has the same one wherever it occurs, with no table to keep or join.
Usual first names move within the names of their gender and script, usual surnames
within theirs.  Where a format
has rules (check digits, private address ranges), the permutation is
applied again until the result obeys the same rules as the original.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from ipaddress import IPv4Address, IPv6Address, ip_address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.llm.store import table

#: First names by script and gender; each moves within its list.
FIRST_NAMES = {
    "latin female": """
        Abigail Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alina Allison Amanda
        Amber Amelia Amélie Amina Amy Ana Andrea Angela Angelika Anita Anja Anke Ann Anna Anne Annette
        Antje Antonia Ashley Astrid Audrey Aurélie Ayşe Barbara Beatrice Beatriz Bettina Beverly
        Birgit Brenda Brigitte Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine
        Cécile Céline Chantal Charlotte Cheryl Chiara Chloé Christina Christine Cindy Claire Clara
        Claudia Concepción Corinne Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Delphine
        Denise Diana Diane Dolores Donna Doris Dorothy Édith Elena Elisabeth Élise Elizabeth Elke Ella
        Ellen Élodie Emily Emma Erika Esther Eva Evelyn Fatima Fatma Fernanda Fiona Florence Françoise
        Franziska Frida Gabriela Gabriele Gisela Giulia Gloria Guadalupe Hannah Heather Heidi Heike
        Helen Helena Helga Hélène Ines Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana Jane Janet
        Janice Jasmin Jeanne Jennifer Jessica Joan Johanna Josefina Joyce Juana Judith Judy Julia Julie
        Karen Karin Katarzyna Katharina Katherine Kathleen Kathryn Katja Katrin Kelly Kerstin Kimberly
        Kristin Lara Latoya Laura Lauren Lea Léa Lena Leonie Leticia Linda Lisa Lori Lucia Lucía Lucie
        Luisa Madison Magdalena Małgorzata Manon Manuela Margaret Margarita María Maria Marie Marina
        Marion Marlene Marta Martha Martina Mary Mathilde Megan Melanie Melissa Mia Michelle Mónica
        Monika Monique Nadine Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia
        Paula Petra Pilar Priya Rachel Raquel Rebecca Regina Renate Rocío Rosa Rosario Ruth Sabine Sabrina
        Samantha Sandra Sara Sarah Sharon Shirley Silke Silvia Simone Sofia Sofía Sonia Sophia Sophie
        Stefanie Stephanie Susan Susana Susanne Svenja Sylvie Tamara Tanja Teresa Theresa Tiffany Ulrike
        Ursula Ute Valentina Valérie Vanessa Vera Verónica Véronique Victoria Virginie Waltraud Wendy
        Ximena Yasmin Yolanda Yvonne Zoé""",
    "latin male": """
        Aaron Abdullah Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alexander
        Alexandre Alfonso Alfred Ali Álvaro Amit Andreas Andrés Andrew Andrzej Ángel Anthony Antoine Antonio
        Armin Arnaud Arthur Arturo Axel Ben Benjamin Benoît Bernard Bernd Björn Brandon Brian Bruce Bruno
        Bryan Carl Carlos Cédric César Charles Chen Christian Christoph Christophe Christopher Claude
        Connor Craig Cristian Damien Daniel David Deepak Dennis Didier Diego Dieter Dirk Dominik Donald
        Douglas Dylan Eduardo Edward Edwin Emil Emilio Emmanuel Enrique Eric Erich Erik Ernst Ethan Étienne
        Eugene Fabian Fabrice Felipe Felix Fernando Florian Francesco Francis Francisco Franck François
        Frank Franz Fred Frédéric Friedrich Fritz Gabriel Gary George Georg Gerald Gerardo Gerhard Gilles
        Giovanni Giuseppe Gonzalo Greg Gregory Guillaume Guillermo Günter Günther Gustav Hans Harald Harold
        Harry Hassan Hector Héctor Heiko Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Holger
        Horst Howard Hugo Ian Ibrahim Ignacio Igor Ivan Jack Jacob Jacques Jaime Jakob James Jan Jason
        Javier Jean Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Jim Joachim Joe Joel Johannes John
        Johnny Jonas Jonathan Jörg Jorge José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin
        Kai Karl Keith Kenneth Kevin Klaus Konrad Krzysztof Kurt Kyle Larry Lars Laurent Lawrence Léo Leon
        Logan Louis Luc Luca Lucas Ludwig Luis Lukas Lutz Manfred Manuel Marc Marcel Marco Marcus Mario
        Mark Markus Martin Mateo Mathieu Matteo Matthew Matthias Maurice Max Maximilian Mehmet Michael
        Michel Miguel Mike Mohamed Mohammed Moritz Muhammad Mustafa Nathan Nicholas Nicolas Niklas Noah
        Norbert Oliver Olivier Omar Óscar Oskar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp
        Philippe Pierre Piotr Rafael Rahul Rainer Ralf Ralph Ramón Raúl Raymond Rémi René Ricardo Richard
        Robert Roberto Rodrigo Roger Roland Rolf Ronald Roy Rubén Rudolf Russell Ryan Salvador Sam Samuel
        Santiago Scott Sean Sebastian Sébastien Sergio Simon Stefan Stephan Stéphane Stephen Steve Steven
        Sven Terry Theodor Théo Thierry Thomas Thorsten Tim Timothy Tobias Tom Tomás Torsten Tyler Ulrich
        Uwe Vicente Víctor Victor Vincent Volker Walter Werner Wilhelm William Wolfgang Xavier Yann Yusuf
        Yves Zachary""",
    "cyrillic female": """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Екатерина Елена
        Елизавета Жанна Зинаида Инна Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария
        Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Юлия Яна""",
    "cyrillic male": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор
        Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор
        Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан
        Семён Сергей Станислав Степан Тимур Фёдор Юрий Яков""",
}
_LIST_OF = {name: names.split() for names in FIRST_NAMES.values() for name in names.split()}
#: Usual surnames, which move within this list; they do not tell a name by themselves.
SURNAMES = """
    Adams Allen Anderson Bailey Baker Bauer Becker Bell Bennett Bernard Bianchi Braun Brown Campbell
    Carter Castro Clark Collins Cooper Cox Davies Davis Díaz Dubois Dupont Durand Edwards Evans Fernández
    Ferrari Fischer Flores Fournier Fuchs García Girard Gómez González Gray Green Gutiérrez Hall Harris
    Hartmann Hernández Hill Hoffmann Huber Hughes Jackson Jiménez Johnson Jones Kaiser Keller Kelly King
    Klein Koch Krause Krüger Lambert Lange Laurent Lee Lefebvre Lehmann Leroy Lewis López Maier Martínez
    Mayer Mercier Meyer Miller Mitchell Moore Morales Moreau Morgan Morris Müller Murphy Navarro Nelson
    Neumann Ortiz Parker Pérez Peters Phillips Ramírez Ramos Reyes Richter Rivera Roberts Robinson
    Rodríguez Rogers Romero Rossi Roux Ruiz Sánchez Schäfer Schmidt Schmitt Schneider Schröder Schulz
    Schwarz Smith Stewart Suárez Taylor Thompson Torres Turner Vargas Vogel Wagner Walker Ward Watson
    Weber Werner White Williams Wilson Wolf Wood Wright Young Zimmermann""".split()
SURNAMES = [name for name in SURNAMES if name not in _LIST_OF]
_LISTED = _LIST_OF | dict.fromkeys(SURNAMES, SURNAMES)
TITLES = {*("Mr Mrs Ms Miss Dr Prof Professor Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Señorita "
            "Sr Sra Srta Don Doña Господин Госпожа").split()}
#: Words in lower case that may stand inside a name.
PARTICLES = ("von van vom zu zum zur de der den dem del della di da do dos das du des la le las los ten "
             "ter bin ibn al el")
#: Words that begin a sentence or heading rather than go on with a name.
NO_NAMES = {*("a an the and or but if in on at of for to from with by as is was are were has had he she it "
              "they we you i this that these those there then when where who what how not no his her "
              "its our your my der die das den dem des ein eine und oder aber wenn als auf mit von zu "
              "im am er sie es wir ihr ich ist war hat nicht le les un une et ou mais si dans sur avec "
              "pour par il elle ils elles nous vous je est ce cette los las una y o pero en con por "
              "para ella ellos es este esta se и а но или в на с по он она они мы вы я это").split()}
#: What is named after people and places: "Florence Museum" is nobody.
NO_NAMES |= {*("museum university college school library institute academy hospital clinic church cathedral "
               "abbey castle palace tower bridge street road avenue lane square park garden gardens zoo beach "
               "bay lake river island valley mountain mount county city town village district airport station "
               "harbour harbor port hotel theatre theater gallery festival stadium arena center centre company "
               "corporation foundation prize award act museo universidad calle plaza musée université rue "
               "platz straße universität").split()}
#: What comes right before somebody's name, in lower case.
INTRODUCTIONS = ("my name is", "full name:", "mein name ist", "ich heiße", "vollständiger name:",
                 "je m'appelle", "je m’appelle", "mon nom est", "nom complet :", "me llamo",
                 "mi nombre es", "nombre completo:", "меня зовут")
#: Letters that stand for each other.  Together with the digits they are all that changes.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáèéêëìíîïòóôöùúûü", "çñß",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
#: Endings that tell a surname's gender and stay as they are.
SURNAME_ENDINGS = ("ова", "ева", "ина", "ская", "ов", "ев", "ин", "ский")
#: Domains that nobody can own stay as they are.
RESERVED_DOMAIN = re.compile(r"(?:^|\.)(?:example\.(?:com|net|org)|example|invalid|test)$", re.I)

_CAPITALS = "".join(c for c in map(chr, range(0x530)) if c.isupper())
_NAME = rf"[{_CAPITALS}][^\W\d_]*(?:['’-][^\W\d_]+)*"
#: Most begin with a character that few places have, and look behind it only then.
_PATTERNS = [
    ("secret", re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])")),
    ("secret", re.compile(r"(?i:\b(?:token|secret|password|passwd|api_?key)\b\s*[=:]\s*[\"'])"
                          r"([^\"'\s]{6,})(?=[\"'])")),
    ("address", re.compile(r"\d(?<![\w.]\d)\d{0,2}(?:\.\d{1,3}){3}(?![\w]|\.\d)")),
    ("account", re.compile(r"[A-Z]{2}(?<![\w.+-]..)\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                           r"(?!\w)")),
    ("card", re.compile(r"\d(?<![\w.+-]\d)(?:\d{12,18}|\d{3}(?:[ -]\d{4}){3})(?!\w|[.-]\d)")),
    ("id", re.compile(r"\d(?<![\w.+-]\d)\d{2}-\d{2}-\d{4}(?![\w-])")),
    ("phone", re.compile(r"(?<![\w.])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
                         r"(?!\w|-\d)")),
    ("phone", re.compile(r"\+(?<![\w.]\+)(?!1\D)\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)")),
    # Without a country: in pairs, or an area code and one or two groups.
    ("phone", re.compile(r"0(?<![\w.,:+/-]0)\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?!\w|[ .,:-]\d)")),
    ("phone", re.compile(r"(?:0(?<![\w.,:+/(-]0)\d{1,4}|\((?<!\w\()0\d{1,4}\))(?:[ /-]\d{6,8}|[ /-]\d{3,4}[ -]\d{4})"
                         r"(?!\w|[.,:-]\d)")),
]
#: Tried only on texts with two colons close together.
_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
_LONG_ADDRESS = re.compile(r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|"
                           r"(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])")
_EMAIL = re.compile(r"[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,}")
_CAPITALISED = re.compile(_NAME)
_NEXT_NAME = re.compile(rf"(\.\s*|\s+)(?:(?:{'|'.join(PARTICLES.split())})\s+)*"
                        rf"((?:[^\W\d_]{{1,3}}['’-])?{_NAME})")
_INTRODUCTION = re.compile(rf"\b(?:{'|'.join(INTRODUCTIONS)})(?=\s)", re.I)
#: Two or three words in capitals that are no part of a longer heading.
_IN_CAPITALS = re.compile(rf"[{_CAPITALS}]{{3}}(?<![^\W\d_]...)(?<![{_CAPITALS}] ...)[{_CAPITALS}]*"
                          rf"(?: [{_CAPITALS}][{_CAPITALS}'’-]+){{1,2}}"
                          rf"(?![^\W\d_]| [{_CAPITALS}]{{2}})")
_ROUNDS = 8


class Surrogates:
    """Surrogates under one secret ``key``."""

    def __init__(self, key: bytes) -> None:
        self._key = hashlib.blake2b(key).digest()[:32]
        self.of = lru_cache(100_000)(self._of)

    def _round(self, kind: str, n: int, i: int, half: int) -> int:
        size = (half.bit_length() + 7) // 8
        content = f"{kind}/{n}/{i}/".encode() + half.to_bytes(size, "big")
        bits = n.bit_length()
        return int.from_bytes(hashlib.shake_256(self._key + content).digest(bits // 8 + 8), "big")

    def _permute(self, x: int, n: int, kind: str, back: bool) -> int:
        """A keyed permutation of ``range(n)``: a Feistel network, walked until it falls inside."""
        low = max(1, (n - 1).bit_length() // 2)
        high = max(1, (n - 1).bit_length() - low)
        while True:
            a, b = x >> low, x & ((1 << low) - 1)
            for i in reversed(range(_ROUNDS)) if back else range(_ROUNDS):
                if i % 2:
                    b ^= self._round(kind, n, i, a) & ((1 << low) - 1)
                else:
                    a ^= self._round(kind, n, i, b) & ((1 << high) - 1)
            x = a << low | b
            if x < n:
                return x

    def move(self, x: int, n: int, kind: str) -> int:
        """Another member of ``range(n)`` for each; none keeps its place if ``n`` is over 1."""
        return self._permute((self._permute(x, n, kind, False) + 1) % n, n, kind, True)

    def same_format(self, text: str, kind: str,
                    fits: Callable[[str], object] = lambda text: None) -> str:
        """A string of the same format for which ``fits`` gives what it gives for ``text``.

        Letters count without their case, and the result has the case of the original.
        """
        lower = text.replace("İ", "I").lower()  # the only letter that gets longer in lower case
        sets = [next((s for s in ("0123456789", *LETTERS) if c in s), "") for c in lower]
        places = [i for i, s in enumerate(sets) if s]
        if not places:
            return text
        n, value, rule = 1, 0, fits(text)
        for i in places:
            value, n = value * len(sets[i]) + sets[i].index(lower[i]), n * len(sets[i])
        # The marks between do not matter, so that two ways to write a number stay one number.
        name = kind + "/" + ",".join(sets[i][0] for i in places)
        while True:
            value = rest = self.move(value, n, name)
            out = list(text)
            for i in reversed(places):
                rest, digit = divmod(rest, len(sets[i]))
                new = sets[i][digit]
                out[i] = new.upper() if text[i] != lower[i] and len(new.upper()) == 1 else new
            if fits("".join(out)) == rule:
                return "".join(out)

    def _of(self, kind: str, text: str) -> str:
        if kind == "email":
            user, _, domain = text.rpartition("@")
            fixed = RESERVED_DOMAIN.search(domain)
            cut = fixed.start() if fixed else domain.rindex(".")
            return f"{self.same_format(user, kind)}@{self.same_format(domain[:cut], kind)}{domain[cut:]}"
        if kind == "address":
            try:
                address = ip_address(text)
            except ValueError:
                return self.same_format(text, kind)
            if address.version == 6:
                # The first 32 bits, which tell the network's kind and provider, stay.
                network, host = divmod(int(address), 1 << 96)
                return str(IPv6Address(network << 96 | self.move(host, 1 << 96, f"{kind}{network}")))
            new = address
            while new == address or _range(new) != _range(address):
                new = IPv4Address(self.move(int(new), 1 << 32, kind))
            return str(new)
        if kind == "secret" and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
            value = self.move(int(text, 16), 16 ** len(text), kind)
            return format(value, f"0{len(text)}{'x' if text == text.lower() else 'X'}")
        if kind == "account":
            country, rest = text[:2], text[4:]
            if account_digits(country, rest) == text[2:4]:
                new = self.same_format(rest, kind + country)
                return country + account_digits(country, new) + new
            return country + self.same_format(text[2:], f"wrong {kind}{country}", lambda new: (
                account_digits(country, new[2:]) == new[:2]))
        if kind == "phone" and (code := re.match(r"\+(?:1|\d{1,2})|\(?0", text)):
            code = code[0]
            return code + self.same_format(text[len(code):], kind + code.strip("("))
        if kind in ("first name", "surname"):
            # A word has one surrogate, whatever its role and also within a double name.
            return "-".join(map(self._name, text.split("-")))
        return self.same_format(text, kind, check_digit if kind == "card" else lambda text: None)

    def _name(self, text: str) -> str:
        names = _LISTED.get(text) or _LISTED.get(text.capitalize())
        if names:
            at = names.index(text if text in names else text.capitalize())
            new = names[self.move(at, len(names), names[0])]
            return new.upper() if text.isupper() else new
        end = next((e for e in SURNAME_ENDINGS if text.lower().endswith(e)), "")
        cut = len(text) - len(end)
        # Listed names are the surrogates of listed names only.
        return self.same_format(text[:cut], "surname" + end,
                                lambda new: (new + end).capitalize() in _LISTED) + text[cut:]


def _range(address: IPv4Address) -> tuple[bool, ...]:
    return (address.is_global, address.is_private, address.is_reserved, address.is_loopback,
            address.is_multicast)


def account_digits(country: str, rest: str) -> str:
    """The two check digits of an international account number."""
    digits = "".join(str(int(c, 36)) for c in rest + country if c != " ")
    return f"{98 - int(digits + '00') % 97:02d}"


def check_digit(number: str) -> bool:
    """Whether a card number's last digit is the right check digit."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0


def _name_at(text: str, at: int, words: list[str]) -> tuple[list[str], int]:
    """``words`` and the words of a name that follow at ``at``, and where they end.

    A name goes on in the next line only as long as it has no surname.
    """
    last = words[-1] if words else ""
    while found := _NEXT_NAME.match(text, at):
        gap, word = found.groups()
        if (word.lower() in NO_NAMES and text[found.end():found.end() + 1] != "."
                or gap[0] == "." and len(last) > 1
                or "\n" in gap and any(w not in _LIST_OF and len(w) > 1 for w in words)):
            break
        at, last = found.end(), word
        if word in TITLES:
            last = ""
            continue
        owner = word[-2:] in ("'s", "’s")
        words.append(word[:-2] if owner else word)
        if owner:
            break
    return words, at


def _plain(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", text.lower()) if c.isalpha())


def _names(text: str) -> Iterator[tuple[int, int, str]]:
    """Names after a title or an introduction, with a usual first name, or spelt in an address."""
    names, last = [], 0
    for found in _CAPITALISED.finditer(text):
        word, start = found[0], found.start()
        title = word in TITLES
        if (start < last or not title and word not in _LIST_OF and word.split("-")[0] not in _LIST_OF
                or start and (text[start - 1].isalnum() or text[start - 1] == "_")):
            continue
        words, end = _name_at(text, found.end(), [] if title else [word])
        if len(words) > (not title):
            names.append(words)
            last = end
    for found in _IN_CAPITALS.finditer(text):
        first, *others = found[0].split()
        if first.capitalize() in _LIST_OF and not NO_NAMES & {w.lower() for w in others}:
            names.append([first, *others])
    lower = text.lower()
    if any(i in lower for i in INTRODUCTIONS):
        names += [_name_at(text, found.end(), [])[0] for found in _INTRODUCTION.finditer(text)]
    if "@" in text:
        users = {_plain(m[0].partition("@")[0]) for m in _EMAIL.finditer(text)}
        last = 0
        for found in _CAPITALISED.finditer(text) if users else ():
            if found.start() >= last and found[0].lower() not in NO_NAMES:
                words, last = _name_at(text, found.end(), [found[0]])
                first, surname = _plain(words[0]), _plain(words[-1])
                if len(words) > 1 and len(surname) > 2 and first and any(
                        surname in u and first[0] in u.replace(surname, "", 1) for u in users):
                    names.append(words)
    parts: dict[str, str] = {}
    for words in names:
        words = [w for w in words if len(w) > 1]  # initials say little and stand for much else
        for i, word in enumerate(words):
            kind = "first name" if i < len(words) - 1 or word in _LIST_OF else "surname"
            for part in (word, *(p for p in word.split("-") if len(p) > 2 and p[0].isupper())):
                parts.setdefault(part, kind)
                if len(part) > 3:
                    parts.setdefault(part.upper(), kind)
    if parts:
        # A person is also meant where only a part of the name stands.
        longest = sorted(parts, key=len, reverse=True)
        for found in re.finditer(rf"\b(?:{'|'.join(map(re.escape, longest))})\b", text):
            yield found.start(), found.end(), parts[found[0]]


def entities(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the personal data in a text, in order and without overlap."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in _EMAIL.finditer(text)]
    if _COLONS.search(text):
        found += [(*m.span(), "address") for m in _LONG_ADDRESS.finditer(text)]
    for kind, pattern in _PATTERNS:
        found += [(*m.span(pattern.groups), kind) for m in pattern.finditer(text)]
    found += _names(text)
    out, last = [], 0
    for start, end, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= last:
            out.append((start, end, kind))
            last = end
    return out


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text rewritten, and ``n_replaced``, the entities in it.

    A NULL text stays NULL and has none.  Repeated rows get equal results.  A
    column of ``docs`` named ``n_replaced`` is replaced.
    """
    kept = [c for c in docs.columns if c != "n_replaced"]
    place = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in batches:
            texts, numbers = [], []
            for item in batch.column(place):
                text = item.as_py()
                found = entities(text) if text else []
                if found:
                    parts, last = [], 0
                    for start, end, kind in found:
                        parts += [text[last:start], surrogates.of(kind, text[start:end])]
                        last = end
                    text = "".join(parts) + text[last:]
                texts.append(text)
                numbers.append(len(found))
            columns = batch.columns
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers, pa.int32())],
                                             [*kept, "n_replaced"])

    schema = T.StructType([*(docs.schema[c] for c in kept),
                           T.StructField("n_replaced", T.IntegerType())])
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)


def documents_with_surrogates(spark: SparkSession, export_dir: str,
                              key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(table(spark, export_dir, "documents").select("doc_id", "text"), key)
