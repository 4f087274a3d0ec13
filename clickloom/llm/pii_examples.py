"""Generate synthetic annotated snippets for training the PII model when a corpus has no annotations.

Each snippet is a templated value between a prefix and a suffix. Values are randomly generated, not
taken from real data. In the templates, # stands for a digit, ? for a letter and % for a hex digit.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.columns import array_literal, make_struct

_ALPHABETS = {
    "#": "0123456789",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "%": "0123456789abcdef",
}

# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "?????.??@?????.com",
        "??é??.##@????#.?????.org",
        "ñ???ü@????.es",
        "????? [at] ????? [dot] net",
        "?????(at)?????.de",
        "????.??? @ ?????.com",
        "ÉA??.##@MAIL#.?????.COM",
    ),
    "ip": ("1##.##.1##.#", "##.2##.#.1##", "##[.]##[.]#[.]1##", "1##.1##.##[.]##"),
    "card": (
        "################",
        "4###############",
        "5###############",
        "3##############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
        "1###############",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "1-###-###-####",
        "+## ## #######",
        "+###########",
        "0# ## ## ## ##",
        "0### #######",
        "0###/######",
        "0## #### ####",
    ),
    "ipv6": (
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "ES######################",
        "GB## BANK #### #### #### ##",
    ),
}

# Formats that are PII only when preceded by a PII prefix.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4############", "6##################"),
    "phone": ("##########",),
    "ssn": ("#########",),
}

_PII_PREFIXES = {
    "email": ("email: ", "mail me at ", "contact "),
    "ip": ("from IP ", "host ", "ip address: "),
    "card": ("card ", "Visa: ", "credit card number ", "tarjeta ", "carte bancaire "),
    "phone": ("call ", "Tel. ", "phone number: ", "call me on ", "Telefon ", "mobile "),
    "ipv6": ("IP ", "host "),
    "ssn": ("SSN: ", "social security number "),
    "iban": ("IBAN ", "account "),
}

# Prefixes that mark a number as non-PII, and hard negatives that only resemble PII.
_NON_PII_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking number ",
    "serial ",
    "SKU: ",
    "part ",
    "ref ",
    "version ",
    "section ",
)
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0#-1#",
    "0#.0#.20##",
    "0#/1#/20## 1#:##",
    "1#:##:##",
    "0#-0#-19##",
    "16###########",
    "978##########",
    "978-#-###-#####-#",
    "#.###############",
    "0.################",
    "##.##########",
    "#,###,###,###",
    "1## ### ### ###",
    "19## 19## 20## 20## 20##",
    "#.#.#.#.#.#",
    "v#.##.#.##",
    "????@2x.png",
    "?????@#.##.#",
    "$#########",
    "+#.#######",
    "%%%f################a%%%",
    "%%c##########e%%",
    "%%%%%%%d#############",
    "#########b%%%%%",
    "0#######f%%%%%%",
    "################e%%%%%%%",
    "%%%%%%%%%%%a################",
    "##########c%%%%%",
    "%%%%%%%%-%%%%-%%%%-############",
    "%%%%%%%%%b0########",
    "############a%%%%%%%%",
)

_NEUTRAL_PREFIXES = (
    "",
    "???? ",
    "?? ?????, ",
    "????.\n",
    "??? (",
    "???: ",
    "?? | ",
    "???!! ",
    "???$$$ ",
    '??? "',
    "##.### ",
)
_SUFFIXES = (
    "",
    " ?????",
    ". ????",
    ", ???",
    ") ??",
    "\n????",
    "!! ???",
    "*** ??",
    " | ??",
    '" ???',
    " ################",
)


def generate_training_snippets(spark: SparkSession, per_case: int = 8) -> DataFrame:
    """Generate deterministic rows of `text` and `spans` for `pii.fit_span_model`."""
    cases = _build_cases()
    cases_array = array_literal(
        cases, "array<struct<lead: string, value: string, kind: string>>"
    )
    case = F.get(cases_array, (F.col("id") % len(cases)).cast("int"))
    suffix = F.get(F.lit(list(_SUFFIXES)), _seeded_random_index(len(_SUFFIXES)))
    templates_df = spark.range(per_case * len(cases)).select(
        "id", F.inline(F.array(case)), suffix.alias("follow_up")
    )
    start = F.length("lead")
    spans = F.array(
        make_struct(kind=F.col("kind"), start=start, end=start + F.length("value"))
    )
    text = _fill_template(F.concat("lead", "value", "follow_up"))
    return templates_df.select(
        text.alias("text"),
        F.filter(spans, lambda span: span["kind"].isNotNull()).alias("spans"),
    )


def _build_cases() -> list[dict]:
    groups = [(_NEUTRAL_PREFIXES, _HARD_NEGATIVE_TEMPLATES, None)]
    for kind, unambiguous in _UNAMBIGUOUS_TEMPLATES.items():
        ambiguous = _AMBIGUOUS_TEMPLATES.get(kind, ())
        groups += [
            (_NEUTRAL_PREFIXES, unambiguous, kind),
            (_PII_PREFIXES[kind], unambiguous + 3 * ambiguous, kind),
        ]
        groups += [(_NEUTRAL_PREFIXES, ambiguous, None)]
        groups += [
            (
                _NON_PII_PREFIXES,
                unambiguous + ambiguous,
                kind if kind in ("email", "ipv6", "iban") else None,
            )
        ]
    return [
        {"lead": prefix, "value": template, "kind": kind}
        for prefixes, templates, kind in groups
        for prefix, template in product(prefixes, templates)
    ]


def _seeded_random_index(n_options: int, *seeds: Column) -> Column:
    return F.pmod(F.xxhash64("id", *seeds), F.lit(n_options)).cast("int")


def _fill_template(template: Column) -> Column:
    def replace_wildcard(char: Column, index: Column) -> Column:
        replacements = (
            F.when(
                char == wildcard,
                F.substring(
                    F.lit(alphabet), _seeded_random_index(len(alphabet), index) + 1, 1
                ),
            )
            for wildcard, alphabet in _ALPHABETS.items()
        )
        return F.coalesce(*replacements, char)

    return F.array_join(F.transform(F.split(template, ""), replace_wildcard), "")
