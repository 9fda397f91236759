"""Licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0``."""

import re
from dataclasses import dataclass

# Restriction scores, from least to most restrictive.
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
STRONG_COPYLEFT = 0.6
LIMITED = 0.8
RESERVED = 1.0

UNKNOWN = "unknown"

# Restriction score per licence family. An SPDX identifier maps to its family by longest prefix match.
RESTRICTIONS = {
    **dict.fromkeys(
        ["0bsd", "cc0", "pddl", "public-domain", "unlicense", "wtfpl"], PUBLIC_DOMAIN
    ),
    **dict.fromkeys(
        [
            "apache",
            "artistic",
            "bsd",
            "bsl",
            "cc-by",
            "isc",
            "mit",
            "odc-by",
            "psf",
            "zlib",
        ],
        PERMISSIVE,
    ),
    **dict.fromkeys(["cddl", "epl", "lgpl", "mpl"], WEAK_COPYLEFT),
    **dict.fromkeys(
        ["agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"], STRONG_COPYLEFT
    ),
    **dict.fromkeys(["busl", "cc-by-nc", "cc-by-nd", "sspl", UNKNOWN], LIMITED),
    **dict.fromkeys(["proprietary", "reserved"], RESERVED),
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*+([()]|[A-Za-z0-9]++(?:[.:-][A-Za-z0-9]++)*+\+?)")
_FAMILY = re.compile(
    f"(?:{'|'.join(sorted(RESTRICTIONS, key=len, reverse=True))})(?=v?[0-9]|[^a-z]|$)"
)


@dataclass(frozen=True)
class LicenseTerms:
    """The licence families in an expression, and the restriction score of its least restrictive option."""

    families: frozenset[str]
    restriction: float


def get_license_family(identifier: str) -> str:
    """Return the licence family of a lower-case identifier, or ``UNKNOWN``."""
    match = _FAMILY.match(identifier)
    return match[0] if match else UNKNOWN


def parse_expression(text: bytes, start: int = 0) -> tuple[list[str], int]:
    """Parse the longest complete expression at ``start`` using the shunting-yard algorithm.

    Returns the lower-case tokens in postfix order and the end offset. The list is empty if there is no expression.
    WITH binds tighter than AND, and AND tighter than OR. Parsing stops at the end of the line or at the first token
    that can't continue the expression, so prose or a comment delimiter may follow.
    """
    output: list[str] = []
    operators: list[str] = []
    last_complete = (0, [], start)
    pos, depth, expects_operand = start, 0, True
    while match := _TOKEN.match(text, pos):
        token = match[1].decode().lower()
        pos = match.end()
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operators.append(token)
            depth += 1
        elif token == ")":
            while (operator := operators.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
        if not depth and not expects_operand:
            last_complete = (len(output), operators[::-1], pos)
    output_length, pending_operators, end = last_complete
    return output[:output_length] + pending_operators, end


def evaluate_expression(postfix: list[str]) -> LicenseTerms:
    """Evaluate a postfix expression. An empty expression evaluates to ``UNKNOWN`` terms.

    OR takes the less restrictive operand and AND the more restrictive one. A WITH exception downgrades strong copyleft
    to weak copyleft and adds no family.
    """
    stack: list[LicenseTerms] = []
    for token in postfix or [UNKNOWN]:
        if token not in _PRECEDENCE:
            family = get_license_family(token)
            stack.append(LicenseTerms(frozenset([family]), RESTRICTIONS[family]))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            restriction = (
                WEAK_COPYLEFT
                if left.restriction == STRONG_COPYLEFT
                else left.restriction
            )
            stack.append(LicenseTerms(left.families, restriction))
        else:
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    left.families | right.families,
                    combine(left.restriction, right.restriction),
                )
            )
    return stack.pop()
