"""Synthetic training sentences covering PII formats that the regex rules miss.

All values are randomly generated; none are taken from real personal data.
"""

from __future__ import annotations

import random
import re
import string

from sheetmill.llm.pii_rules import is_card_number
from sheetmill.llm.semi_crf import Span

# Template placeholders: # is a digit, N a digit 2-9, B a number 0-255, X a hex digit and W a word.
_PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W##@W#.W.org",
        "Wé.##@W.W.com",
        "Wü_W@W-W.de",
        "W @ W.com",
        "W [at] W [dot] com",
        "W.W[at]W[dot]org",
        "W(at)W.net",
        "W.## (at) W (dot) W (dot) com",
        "W at W dot com",
        "W dot W at W dot co dot uk",
        "W## AT W DOT edu",
        "W{at}W.fr",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "B dot B dot B dot B",
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2XXX:XXX:XXXX::XXXX:XXX:XXXX",
        "fe80::XXX:XXXX",
    ),
    "card": (
        "N###############",
        "N### #### #### ####",
        "N###-####-####-####",
        "N###.####.####.####",
        "N###/####/####/####",
        "N### - #### - #### - ####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# ## #### ####",
        "+N###########",
        "(N##) N##-####",
        "(N##)N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "00N# ## #### ####",
        "0N##/#######",
    ),
}

# Negative examples that are not PII: dates, amounts, versions, reference numbers and digests.
_NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "######",
    "########",
    "##########",
    "#############",
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "#.#",
    "##.##",
    "#.##.#",
    "v#.#.#",
    "N###.N##.9##.###",
    "B.B.B.9##",
    "#,###,###.##",
    "# ### ###",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:3#:4#",
    "20##-0#-1# 1#:3#",
    "19##-20##",
    "##-##",
    "+#.#",
    "+##",
    "978-#-###-#####-#",
    "#####-####",
    "## ## ## ##",
    "#, #, ##",
    "W#",
    "W-###",
    "@W",
    "W at W",
    "W dot W",
    "W at ##",
    "W@#.#.#",
    "X" * 8,
    "X" * 32,
    "X" * 40,
    "XXXXXXXX-XXXX-XXXX-XXXXXXXXXXXX",
)

_CONTEXT_PREFIXES = {
    "email": ("email", "mail:", "contact", "to"),
    "ip": ("IP", "host", "server:", "from"),
    "card": ("card", "Visa:", "number"),
    "phone": ("call", "phone:", "Tel.", "fax", "at"),
    None: (
        "order",
        "version",
        "ISBN",
        "on",
        "at",
        "page",
        "token =",
        "invoice",
        "number",
    ),
}
_WRAPPER_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "({})",
    '"{}"',
    "<{}>",
    "{}!",
    "{};",
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate sentences containing one or two values, each paired with its PII spans."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        text = _fill_template(rng.choice(["", "W ", "W. ", "W, W ", "W\n"]), rng)
        spans = []
        for kind in rng.choices(
            [*_PII_TEMPLATES, None, None, None], k=rng.choice([1, 1, 2])
        ):
            value = _fill_template(
                template := rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)),
                rng,
            )
            while is_card_number(value) != (kind == "card"):
                value = _fill_template(template, rng)
            prefix, suffix = rng.choice(_WRAPPER_TEMPLATES).split("{}")
            text += (
                rng.choice(["", "", f"{rng.choice(_CONTEXT_PREFIXES[kind])} "]) + prefix
            )
            spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
            text += f"{value}{suffix} "
        text += _fill_template(rng.choice(["", "W", "W W.", "at W"]), rng)
        examples.append((text.rstrip(), spans))
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "B": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "X": lambda: rng.choice(string.hexdigits[:16]),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
    }
    return re.sub("[#NBXW]", lambda match: generators[match[0]](), template)
