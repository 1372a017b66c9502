"""Generate synthetic PII training examples from an unlabelled corpus.

Corpus passages provide the context. Fake PII is injected in the many formats that the regexes miss, along with hard
negatives such as dates, prices and version numbers. All injected values are randomly generated.
"""

import random
import re
import string
from collections.abc import Iterator

from hazeline.llm.pii_patterns import Span, passes_luhn
from hazeline.llm.span_tagger import EXAMPLE_CHARS

# Template placeholders: # is a digit, N a nonzero digit, O an octet (0-255), H a hex digit, C an uppercase letter or
# digit, W a word, M a mailbox and T a top-level domain.
_PII_TEMPLATES = {
    "email": (
        "M@W.T",
        "M@W.W.T",
        "M@W#.W.T",
        "M@W-W.T",
        "M @ W.T",
        "M [at] W [dot] T",
        "M [at] W.T",
        "M[at]W[dot]T",
        "M (at) W (dot) T",
        "M(at)W.T",
        "M {at} W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2HHH:HHH:HHHH::HHHH:HH",
        "2HHH:HHHH:HHHH:H:HH:HHHH:HHH:HHHH",
    ),
    "card": (
        "N###############",
        "N###############",
        "N##############",
        "N### #### #### ####",
        "N###-####-####-####",
        "N###.####.####.####",
        "N### ###### #####",
        "N###/####/####/####",
    ),
    "phone": (
        "+N (###) ###-####",
        "+N# ## #### ####",
        "+N##########",
        "+N-###-###-####",
        "+N# # ## ## ## ##",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/#######",
        "00N# ### #######",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "N",
    "N.",
    "N#",
    "N##",
    "19##",
    "20##",
    "(19##)",
    "19##-20##",
    "N####",
    "N######",
    "N.#",
    "N.#.",
    "N#.##",
    "N#,###",
    "N,###,###",
    "$N##.##",
    "N#%",
    "+N#",
    "+N.#%",
    "-N#",
    "20##-0N-2#",
    "2#/0N/20##",
    "2#.0N.20##",
    "1#:3#",
    "1#:2#:4#",
    "vN.#.#",
    "N.N#.#",
    "pp. N##-N##",
    "N, N#, N##",
    "N N# N# N",
    "@W",
    "W.T",
    "www.W.T",
    "https://W.T/W/N###",
    "W.W",
    "W#",
    "W_N#",
    "(W)",
    "[N#]",
    "W-W",
    "W=" + "H" * 18,
    'W = "' + "H" * 40 + '"',
    "H" * 12,
    "C" * 20,
    "CC-CC N.#.",
)
_MAILBOX_TEMPLATES = ("W", "W.W", "W_W", "W##", "W.##", "W-W")
_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "io",
    "de",
    "fr",
    "es",
    "co.uk",
    "info",
)
_CONTEXT_TEMPLATES = (" {} ",) * 8 + (
    " {}, ",
    " {}. ",
    " {}.\n",
    "\n{} ",
    " {}\n",
    ": {} ",
    " ({}) ",
    ' "{}" ',
    " <{}> ",
)

_UNLABELLED_PII_PATTERN = re.compile(r"\S*[0-9@]\S*")


def generate_examples_from_text(
    text: str, count: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield labelled examples of at most ``EXAMPLE_CHARS`` from random positions in ``text``, deterministic per text."""
    rng = random.Random(text)
    for _ in range(count):
        position = rng.randrange(len(text) + 1)
        # Numbers and addresses already in the text are unlabelled, so they must be removed from the context.
        context = _UNLABELLED_PII_PATTERN.sub(
            "", text[max(0, position - EXAMPLE_CHARS) : position + EXAMPLE_CHARS]
        )
        before, _, after = (
            context.partition(" ") if rng.random() < 0.1 else _halves(context)
        )
        kind = rng.choice([*_PII_TEMPLATES, "email", "phone", None, None, None, None])
        value = _generate_fake_value(kind, rng) if kind or rng.random() < 0.75 else ""
        prefix, suffix = (
            rng.choice(_CONTEXT_TEMPLATES).split("{}") if value else (" ", "")
        )
        if rng.random() < 0.05:
            suffix = rng.choice("!*#$&;?") * rng.randint(1, 3) + " "
        before += prefix
        before = before[
            max(0, len(before) - rng.randint(0, max(0, EXAMPLE_CHARS - len(value)))) :
        ]
        spans = (
            [Span(kind, len(before), min(len(before) + len(value), EXAMPLE_CHARS))]
            if kind
            else []
        )
        yield (before + value + suffix + after)[:EXAMPLE_CHARS], spans


def _halves(passage: str) -> tuple[str, str, str]:
    middle = len(passage) // 2
    word_tail, space, after = passage[middle:].partition(" ")
    return passage[:middle] + word_tail, space, after


def _generate_fake_value(kind: str | None, rng: random.Random) -> str:
    value = _fill_template(
        rng.choice(_PII_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES), rng
    )
    if kind != "card":
        return value
    candidates = (value[:-1] + digit for digit in string.digits)
    return next(card for card in candidates if passes_luhn(re.sub(r"\D", "", card)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[1:]),
        "O": lambda: str(rng.randrange(rng.choice((10, 256, 256, 256)))),
        "H": lambda: rng.choice(string.hexdigits[:16]),
        "C": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "W": lambda: "".join(
            rng.choices(string.ascii_lowercase + "aeinorst" * 3, k=rng.randint(2, 10))
        ),
        "M": lambda: rng.choice((str, str, str, str.title))(
            _fill_template(rng.choice(_MAILBOX_TEMPLATES), rng)
        ),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
