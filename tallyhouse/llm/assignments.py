"""Detect literals assigned to sensitive names in source code and configuration.

The lexer is language-agnostic. It recognises common assignment syntax, parses the right-hand side
as a concatenation of literals and references, and resolves references to earlier bindings. A secret
is therefore reported where it is defined, even if it only flows into a sensitive name later.
A name's sensitivity propagates to its list elements and nested settings.

There are no length limits. Matching runs in linear time because each pattern starts only at the
boundary of a run of characters and does not backtrack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

# Confidence that a name containing one of these words or word pairs holds a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "privatekey",
            "secretkey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "token",
            "pwd",
            "accesskey",
            "signingkey",
            "encryptionkey",
            "masterkey",
            "accountkey",
        ],
        0.9,
    ),
    **dict.fromkeys(["credential", "authorization", "auth", "pass"], 0.75),
    "tokens": 0.65,
}
# Names ending in one of these words hold metadata about a secret rather than the secret itself.
DESCRIPTIVE_WORDS = frozenset(
    "count description dir enabled endpoint env expiry field file format header hint host id label len length limit "
    "message method mode name path pattern policy port prefix prompt provider ref regex required size timeout ttl type "
    "uri url user username".split()
)
# Fraction of a parent name's sensitivity that its nested settings inherit.
INHERITED_SCORE_FACTOR = 0.8

# Functions and mappings that look up a setting by name, and functions that only convert a value's type or encoding.
LOOKUP_FUNCTIONS = frozenset(
    "env environ fetch get getenv getenvironmentvariable getordefault getproperty".split()
)
CONVERSION_FUNCTIONS = frozenset(
    "atob b64decode bytes decode from fromhex secretstr str string unhexlify".split()
)

# Prefilter in RE2 syntax: a text with no match has no sensitive bindings.
SENSITIVE_PREFILTER_PATTERN = r"(?i)pass|pwd|secret|token|credential|auth|(api|private|access|signing|encryption|master|account)\S*key"

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""
      \b(?:name|key)=["'](?P<attribute>{_NAME})["'][ \t]++value=
    | \bname:[ \t]*+["']?(?P<entry>{_NAME})["']?\s++value:
    | <(?P<element>{_NAME})>
    | \b(?P<setter>(?:[sS]et|[wW]ith)[A-Z_]\w*+)\((?![ \t]*+["']{_NAME}["'][ \t]*+,)
    | \([ \t]*+["'](?P<argument>{_NAME})["'][ \t]*+,
    | (?:\#define[ \t]++|\bENV[ \t]++|(?<!\S)--)(?P<directive>{_NAME})[ \t]++(?![=-])
    | (?<![\w.-])[\d.-]*+(?P<variable>{_NAME})["']?\]?(?:[ \t]*+:[ \t]++[&\w.\[\]]++(?=[ \t]++=[^=]))?
      [ \t]*+(?P<operator>:=|=>|\+=|=(?!=)|:(?!:|//))
    | ://[^\s:/@]*+:(?P<login>[^\s/@]++)@
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND = re.compile(
    r"""
    [ \t]*+(?:(?:\(|\\\r?\n)\s*+)?(?:
        [rbfuRBFU@]{0,2}(?:
            "{3}(?P<long_double>[\s\S]*?)"{3} | '{3}(?P<long_single>[\s\S]*?)'{3} | `(?P<template>[^`\n]*+)`
          | "(?P<double>[^"\\\n]*+(?:\\.[^"\\\n]*+)*+)" | '(?P<single>[^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'
        )
      | (?:(?:Bearer|Basic)[ ])?(?P<bare>(?:\$\{[\w.]++(?::[^{}\n]*+)?\}|[^\s"'`,;&<>()\[\]{}])++)(?P<call>[(\[])?
    )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""\s*+(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+|[ \t]++(?=["'])"""
)
_REFERENCE = re.compile(
    r"\$?\{([\w.]++)\}|\$(\w+)|%\((\w++)\)s|\$\{([\w.]++):(?![?+])[-=]?(?P<fallback>[^{}\n]*+)\}"
)
_FALLBACK_PREFIX = re.compile(
    r"""["'][\w.:-]++["'](?:,[ \t]*+(?:default=)?|[)\]][ \t]*+(?:or\b|\|\||\?[?:]))"""
)
_LINE_PREFIX = re.compile(r"(?P<indent>[ \t]*+)(?:(?:-|export)[ \t]++)?")
_PRECEDING_TARGETS = re.compile(
    rf"[ \t]*+(?:(?:const|let|local|var)[ \t]++)?((?:{_NAME},[ \t]*+)++)", re.ASCII
)
_BLOCK_SCALAR = re.compile(
    r"[ \t]++[|>][+-]?\r?\n(?P<indent>[ \t]++)\S.*+(?:\n(?P=indent).*+)*+"
)
_LINE_CONTENT = re.compile(r"\S[^\r\n]*")
_NESTING = re.compile(r"[ \t]*+(?:(?P<bracket>[\[{])|\r?\n)")
_STRING_OR_BRACKET = re.compile(r""""(?:[^"\\\n]|\\.)*+"?|'[^'\n]*+'|[\[\]{}]""")
_FIRST_ELEMENT = re.compile(r"[ \t]*+(?P<closed>)(?P<opened>[\[({][\s\[({]*+)")
_NEXT_ELEMENT = re.compile(r"(?P<closed>[\s\])}]*+),(?P<opened>[\s\[({]*+)")
_YAML_LIST_ITEM = re.compile(r"[ \t]*+\r?\n\s*+-[ \t]++")
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\[.*\]|\$?\{.*\}|\$\w+|%\w+%|(?:your|example|dummy|sample|replace|insert)[\W_].*"
    r"|change.?(?:me|it)|redacted|placeholder|undefined|password|secret|string|required|optional|example"
)
_IDENTIFIER = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+\W?")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Anchor "auth" and "pass" to avoid false positives on words such as "compass".
_SUFFIX_PATTERNS = (
    f"^{word}" if word in ("auth", "pass") else word
    for word in sorted(SENSITIVE_WORDS, key=len, reverse=True)
)
_SENSITIVE_SUFFIX = re.compile(f"({'|'.join(_SUFFIX_PATTERNS)})s?$")
_CHARACTER_CLASSES = [
    frozenset(chars.encode())
    for chars in (ascii_lowercase, ascii_uppercase, digits, punctuation)
]

_MIN_LENGTH = 6


@dataclass(frozen=True)
class ValueSummary:
    """Statistics for scoring a constant. Its text is never materialised, as references can grow it exponentially."""

    log_length: float
    byte_shares: Mapping[int, float]
    is_placeholder: bool

    @classmethod
    def of(cls, literal: str) -> ValueSummary:
        """Summarise a non-empty literal."""
        encoded = literal.encode()
        frequencies = {
            byte: count / len(encoded) for byte, count in Counter(encoded).items()
        }
        return cls(
            math.log(len(literal)), frequencies, bool(_PLACEHOLDER.fullmatch(literal))
        )

    def __add__(self, other: ValueSummary) -> ValueSummary:
        shorter, longer = sorted([self.log_length, other.log_length])
        log_length = longer + math.log1p(math.exp(shorter - longer))
        frequencies = Counter()
        for part in (self, other):
            weight = math.exp(part.log_length - log_length)
            frequencies.update(
                {byte: weight * freq for byte, freq in part.byte_shares.items()}
            )
        return ValueSummary(
            log_length, +frequencies, self.is_placeholder and other.is_placeholder
        )

    @cached_property
    def score(self) -> float:
        """Confidence that the value is a secret: 0 for short values and placeholders, higher with more entropy."""
        if (
            self.log_length < math.log(_MIN_LENGTH - 0.5)
            or self.is_placeholder
            or len(self.byte_shares) == 1
        ):
            return 0.0
        entropy = -sum(freq * math.log2(freq) for freq in self.byte_shares.values())
        num_classes = sum(
            not char_class.isdisjoint(self.byte_shares)
            for char_class in _CHARACTER_CLASSES
        )
        space_ratio = self.byte_shares.get(ord(" "), 0)
        is_sentence = space_ratio > 1 / 12 and math.log(
            space_ratio
        ) + self.log_length > math.log(1.5)
        return min(1.0, 0.3 + 0.1 * entropy + 0.08 * num_classes) * (
            0.45 if is_sentence else 1
        )


@dataclass(eq=False, slots=True)
class Binding:
    """A name with its constant ``value``, the spans of its own literals, and the bindings it references.

    A list has one binding for each of its ``elements``. A nested setting that inherits its ``sensitivity`` from a
    parent also takes the parent's name.
    """

    name: str
    sensitivity: float
    value: ValueSummary | None = None
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Binding] = field(default_factory=list)
    elements: ListElements | None = None

    def add_literal(self, text: str, start: int, end: int) -> None:
        """Append the literal ``text[start:end]`` to the value."""
        if start < end:
            self.literals.append((start, end))
            self._extend(ValueSummary.of(text[start:end]))

    def add_source(self, source: Binding) -> None:
        """Append the value of an earlier binding."""
        self.sources.append(source)
        self.elements = self.elements or source.elements
        self._extend(source.value)

    def _extend(self, value: ValueSummary | None) -> None:
        self.value = self.value + value if self.value and value else self.value or value


@dataclass(eq=False)
class ListElements:
    """The ``members`` of a list. ``judged`` is the highest sensitivity they have been scored with so far."""

    members: list[Binding]
    judged: float = 0.0


def find_sensitive_literals(
    text: str, min_score: float
) -> Iterator[tuple[int, int, str, float]]:
    """Yield ``(start, end, name, score)`` for each literal that flows into a sensitive name, using the first match."""
    visited, seen_spans = set(), set()
    for binding in _Lexer(text).bindings():
        candidates = [binding]
        if binding.elements and binding.elements.judged < binding.sensitivity:
            candidates, binding.elements.judged = (
                candidates + binding.elements.members,
                binding.sensitivity,
            )
        for candidate in candidates:
            score = (
                binding.sensitivity
                and candidate.value
                and binding.sensitivity * candidate.value.score
            )
            stack = [candidate] if score and score >= min_score else []
            while stack:
                if (source := stack.pop()) not in visited:
                    visited.add(source)
                    stack += source.sources
                    yield from (
                        (*span, binding.name, score)
                        for span in source.literals
                        if span not in seen_spans
                    )
                    seen_spans.update(source.literals)


def score_name_sensitivity(name: str, inherited: float = 0.0) -> float:
    """Return the confidence that ``name`` holds a secret, regardless of case style or separators.

    Sensitive words also match as plurals and as suffixes of compounds such as ``PGPASSWORD``. The score is at
    least ``inherited``, unless the name ends in a descriptive word, which scores 0.
    """
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if words and not DESCRIPTIVE_WORDS.isdisjoint(
        [words[-1], words[-1].removesuffix("s")]
    ):
        return 0.0
    suffix_matches = filter(
        None,
        map(_SENSITIVE_SUFFIX.search, [*words, *map("".join, zip(words, words[1:]))]),
    )
    return max([inherited, *(SENSITIVE_WORDS[match[1]] for match in suffix_matches)])


class _Lexer:
    """A single-pass lexer that tracks earlier bindings, the current line and the enclosing scopes."""

    def __init__(self, text: str):
        self._text = text
        self._known: dict[str, Binding] = {}
        # Scope stack: each parent binding, with the end offset or indentation level that closes its scope.
        self._outer: list[tuple[Binding, float, int]] = []
        self._place = self._unquoted_end = self._list_end = 0
        self._start_line(0)

    def bindings(self) -> Iterator[Binding]:
        """Yield every binding, resolving references to earlier constants."""
        for target in _TARGET.finditer(self._text):
            self._move_to(target.start())
            if target["login"]:
                binding = self._bind("url_password")
                self._read_template(*target.span("login"), binding)
                yield binding
            else:
                bindings_by_name = self._read_parallel(target) or self._read_single(
                    target
                )
                self._known.update(bindings_by_name)
                yield from bindings_by_name.values()

    def _start_line(self, start: int) -> None:
        self._opening, self._earlier_names = (
            regex.match(self._text, start)
            for regex in (_LINE_PREFIX, _PRECEDING_TARGETS)
        )
        self._indent = self._opening.end("indent") - start

    def _move_to(self, pos: int) -> None:
        line_break, self._place = self._text.rfind("\n", self._place, pos), pos
        if line_break >= 0:
            self._start_line(line_break + 1)
        depth = self._opening.end() - self._opening.start()
        while self._outer and (
            pos >= self._outer[-1][1] or depth <= self._outer[-1][2]
        ):
            self._outer.pop()

    def _bind(self, name: str) -> Binding:
        score = score_name_sensitivity(name)
        if (
            self._outer
            and not score
            and self._place >= self._list_end
            and (parent := self._outer[-1][0]).sensitivity
        ):
            return Binding(
                parent.name, score_name_sensitivity(name, parent.sensitivity)
            )
        return Binding(name, score)

    def _read_single(self, target: re.Match) -> dict[str, Binding]:
        name = target["variable"] or target[target.lastgroup]
        binding = self._bind(name)
        if target["operator"] == "+=" and name in self._known:
            binding.add_source(self._known[name])
        # In an unquoted value such as a=b=c, only the first name is assigned the value.
        if target.start() < self._unquoted_end:
            return {name: binding}
        if target.start() >= self._list_end and (
            elements := list(self._read_elements(target))
        ):
            if len(elements) == 1:
                binding.add_source(elements[0])
            else:
                binding.elements = ListElements(elements)
        else:
            self._read_value(target, target.end(), binding)
        if target["variable"] and (binding.sensitivity or self._outer):
            factor = INHERITED_SCORE_FACTOR if binding.name == name else 1
            self._pass_down(
                Binding(binding.name, factor * binding.sensitivity), target.end()
            )
        return {name: binding}

    def _pass_down(self, parent: Binding, pos: int) -> None:
        """Push ``parent`` as the scope of any bracketed or indented block starting at ``pos``."""
        if match := _NESTING.match(self._text, pos):
            bounds = (
                (self._closings.get(match.start("bracket"), 0), -1)
                if match["bracket"]
                else (math.inf, self._indent)
            )
            self._outer.append((parent, *bounds))

    def _read_parallel(self, target: re.Match) -> dict[str, Binding]:
        """Parse an assignment like ``a, b = 1, 2`` whose last name is ``target``. Return {} if a value is missing."""
        preceding, text = self._earlier_names, self._text
        if (
            target["operator"] not in ("=", ":=")
            or not preceding
            or preceding.end() != target.start()
        ):
            return {}
        names = [
            name.strip() for name in (preceding[1] + target["variable"]).split(",")
        ]
        pos = target.end()
        bindings = list(map(self._bind, names))
        unquoted_end = self._unquoted_end
        for binding in bindings[:-1]:
            end = self._read_value(target, pos, binding)
            pos, self._unquoted_end = end + 1 + text.startswith(", ", end), unquoted_end
            if (
                not text.startswith(",", end)
                or _TARGET.match(text, pos)
                or not _OPERAND.match(text, pos)
            ):
                return {}
        self._read_value(target, pos, bindings[-1])
        return dict(zip(names, bindings))

    def _read_elements(self, target: re.Match) -> Iterator[Binding]:
        """Yield the elements of the bracketed or YAML list after ``target``, stopping at the first key-value pair."""
        text, pos, depth = self._text, target.end(), 0
        separator = (
            _YAML_LIST_ITEM if _YAML_LIST_ITEM.match(text, pos) else _FIRST_ELEMENT
        )
        while sep_match := separator.match(text, pos):
            if separator is not _YAML_LIST_ITEM:
                num_closed, num_opened = (
                    len("".join(sep_match[group].split()))
                    for group in ("closed", "opened")
                )
                if num_closed >= depth > 0:
                    return
                depth = depth - num_closed + num_opened
                separator = _NEXT_ELEMENT
            key = _TARGET.match(
                text, sep_match.end() + text.startswith(("'", '"'), sep_match.end())
            )
            has_key = key and (
                key.start() == sep_match.end() or re.search("['\"]", key[0])
            )
            element = Binding("", 0.0)
            if (
                has_key
                or (pos := self._read_value(target, sep_match.end(), element))
                == sep_match.end()
            ):
                return
            self._list_end = pos
            yield element

    def _read_value(self, target: re.Match, pos: int, binding: Binding) -> int:
        """Parse the operands starting at ``pos`` into ``binding`` and return the end offset of the last one."""
        text, end = self._text, pos
        # Blocks under non-sensitive names may embed scripts or config files, whose bindings are parsed separately.
        if binding.sensitivity and (block := _BLOCK_SCALAR.match(text, pos)):
            for line in _LINE_CONTENT.finditer(text, block.end("indent"), block.end()):
                self._read_template(*line.span(), binding)
            self._unquoted_end = block.end()
            return block.end()
        while operand := _OPERAND.match(text, pos):
            unquoted, end = operand["bare"], operand.end()
            if unquoted is None:
                self._read_template(*operand.span(operand.lastgroup), binding)
            else:
                self._unquoted_end = end
                if operand["call"]:
                    if pos := self._constant_in_call(operand):
                        continue
                    break
                if all(name in self._known for name in unquoted.rstrip("+").split("+")):
                    for name in unquoted.rstrip("+").split("+"):
                        binding.add_source(self._known[name])
                elif not _IDENTIFIER.fullmatch(unquoted) or self._takes_unquoted_words(
                    target, operand
                ):
                    self._read_template(*operand.span("bare"), binding)
            concat_op = _CONCAT_OPERATOR.match(
                text, end - (unquoted or "").endswith("+")
            )
            if not concat_op or _TARGET.match(text, concat_op.end()):
                break
            pos = concat_op.end()
        return end

    def _constant_in_call(self, call: re.Match) -> int | None:
        """Return the offset of a conversion's argument or a lookup's fallback value, or None if there is neither."""
        function = re.split("[.:]", call["bare"])[-1].lower()
        if function in LOOKUP_FUNCTIONS and (
            fallback := _FALLBACK_PREFIX.match(self._text, call.end())
        ):
            return fallback.end()
        return call.end() if function in CONVERSION_FUNCTIONS else None

    def _takes_unquoted_words(self, target: re.Match, operand: re.Match) -> bool:
        """Check whether an unquoted word is a literal (in markup or a full config line), not a variable or prose."""
        if target.lastgroup in ("element", "entry"):
            return True
        text, end = self._text, operand.end()
        is_whole_line = (
            target.start() == self._opening.end() and text[end : end + 1] in "\r\n"
        )
        return (
            is_whole_line
            and not text.endswith(" =", 0, target.end())
            and not re.search("[._]", operand["bare"])
        )

    def _read_template(self, start: int, end: int, binding: Binding) -> None:
        """Parse an interpolated literal, resolving each reference to a known binding or its fallback value."""
        for reference in _REFERENCE.finditer(self._text, start, end):
            source = self._known.get(next(filter(None, reference.groups())))
            if source or reference["fallback"]:
                binding.add_literal(self._text, start, reference.start())
                if source:
                    binding.add_source(source)
                else:
                    binding.add_literal(self._text, *reference.span("fallback"))
                start = reference.end()
        binding.add_literal(self._text, start, end)

    @cached_property
    def _closings(self) -> dict[int, int]:
        """A mapping of opening to closing offsets for square and curly brackets outside string literals."""
        closing_offsets, stack = {}, []
        for token in _STRING_OR_BRACKET.finditer(self._text):
            if token[0] in "[{":
                stack.append(token.start())
            elif token[0] in "]}" and stack:
                closing_offsets[stack.pop()] = token.start()
        return closing_offsets
