"""Chat template compiler: parses source to an AST, folds constants and compiles to closures.

A template is text around one ``{% for message in messages %}`` loop. It may use ``{{ value }}``,
``{% if %}`` with ``elif`` and ``else``, and ``{% generation %}`` to mark training target spans.
A ``-`` just inside a tag strips adjacent whitespace. Values are literals, named constants and
the fields in ``FIELDS``, combined with comparisons, ``in``, ``and``, ``or``, ``not``, ``%`` and the
filters in ``FILTERS``. All other syntax is rejected and ``eval`` is never called, so a template
cannot access arbitrary objects and runs in time linear in the number of turns. Any value that
depends on a turn is escaped.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a construct the sandbox does not allow."""


class Turn(NamedTuple):
    """A message with its zero-based index and the number of messages in its conversation."""

    role: str
    content: str
    place: int
    total: int


FIELDS: dict[str, Callable[[Turn], Any]] = {
    "message.role": lambda turn: turn.role,
    "message.content": lambda turn: turn.content,
    "loop.index0": lambda turn: turn.place,
    "loop.index": lambda turn: turn.place + 1,
    "loop.length": lambda turn: turn.total,
    "loop.first": lambda turn: turn.place == 0,
    "loop.last": lambda turn: turn.place == turn.total - 1,
}
FILTERS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}

_OPERATORS = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.Mod: lambda a, b: operator.index(a) % operator.index(b),
    ast.And: lambda *values: next((value for value in values if not value), values[-1]),
    ast.Or: lambda *values: next((value for value in values if value), values[-1]),
}
_TAG_PATTERN = re.compile(
    r"(?:\s*\{\{-|\{\{)(.*?)(?:-\}\}\s*|\}\})|(?:\s*\{%-|\{%)(.*?)(?:-%\}\s*|%\})", re.S
)


class Constant(NamedTuple):
    value: Any


class Field(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable
    arguments: list


class Output(NamedTuple):
    value: Constant | Field | Call


class Branch(NamedTuple):
    test: Constant | Field | Call
    then: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class Loop(NamedTuple):
    body: list


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans of its generation blocks."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def parse_template(source: str, constants: Mapping[str, Any]) -> list:
    """Parse template source into a list of statements."""
    return _block(_tokenize(source), constants, "end of template")[0]


def fold(statements: list) -> list:
    """Fold constant expressions, eliminate dead branches and merge adjacent constant outputs."""
    folded: list = []
    for statement in (
        simplified
        for original in statements
        for simplified in _fold_statement(original)
    ):
        match folded[-1:], statement:
            case [Output(Constant(previous))], Output(Constant(current)):
                folded[-1] = Output(Constant(f"{previous}{current}"))
            case _:
                folded.append(statement)
    return folded


def compile_template(
    source: str, constants: Mapping[str, Any], escape: Callable[[str], str]
) -> Callable[[Turn, RenderBuffer], None]:
    """Compile a template into a function that renders one turn.

    Text before the loop is rendered with the first turn, and text after it with the last.
    """
    statements = fold(parse_template(source, constants))
    loop_indices = [
        i for i, statement in enumerate(statements) if isinstance(statement, Loop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError("a template needs exactly one loop over the messages")
    prefix = statements[: loop_indices[0]]
    loop = statements[loop_indices[0]]
    suffix = statements[loop_indices[0] + 1 :]
    if not all(
        isinstance(s, Output) and isinstance(s.value, Constant) for s in prefix + suffix
    ):
        raise TemplateError("only constants can be used outside the loop")
    header = Branch(Field("loop.first"), prefix, [])
    footer = Branch(Field("loop.last"), suffix, [])
    return _compile_statement([header, *loop.body, footer], escape)


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    for i, segment in enumerate(_TAG_PATTERN.split(source)):
        if i % 3 == 0 and segment:
            if "{{" in segment or "{%" in segment:
                raise TemplateError(f"a tag is not closed in {segment!r}")
            yield "plain text", segment
        elif i % 3 == 1 and segment is not None:
            yield "a value", segment
        elif i % 3 == 2 and segment is not None:
            keyword, *rest = segment.split(maxsplit=1) or [""]
            yield keyword, "".join(rest)
    yield "end of template", ""


def _block(
    tokens: Iterator, constants: Mapping, *terminators: str
) -> tuple[list, str, str]:
    """Parse up to a terminator and return the statements, that keyword and the rest of its tag."""
    statements: list = []
    while True:
        keyword, rest = next(tokens)
        if keyword in terminators:
            return statements, keyword, rest
        if keyword == "plain text":
            statements.append(Output(Constant(rest)))
        elif keyword == "a value":
            statements.append(Output(_parse_expression(rest, constants)))
        elif keyword == "if":
            statements.append(_parse_branch(rest, tokens, constants))
        elif keyword == "generation":
            statements.append(Generation(_block(tokens, constants, "endgeneration")[0]))
        elif keyword == "for" and rest.split() == ["message", "in", "messages"]:
            statements.append(Loop(_block(tokens, constants, "endfor")[0]))
        else:
            raise TemplateError(
                f"expected {' or '.join(terminators)}, but found: {keyword} {rest}"
            )


def _parse_branch(condition: str, tokens: Iterator, constants: Mapping) -> Branch:
    then_body, keyword, rest = _block(tokens, constants, "elif", "else", "endif")
    if keyword == "elif":
        else_body = [_parse_branch(rest, tokens, constants)]
    else:
        else_body = _block(tokens, constants, "endif")[0] if keyword == "else" else []
    return Branch(_parse_expression(condition, constants), then_body, else_body)


def _parse_expression(source: str, constants: Mapping) -> Constant | Field | Call:
    def convert(node: ast.expr) -> Constant | Field | Call:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in constants:
                return Constant(constants[name])
            case ast.Attribute(ast.Name(namespace), name) | ast.Subscript(
                ast.Name(namespace), ast.Constant(name)
            ) if (f"{namespace}.{name}" in FIELDS):
                return Field(f"{namespace}.{name}")
            case ast.List(items) | ast.Tuple(items):
                return Call(lambda *values: values, [convert(item) for item in items])
            case ast.BinOp(value, ast.BitOr(), ast.Name(name)) if name in FILTERS:
                return Call(FILTERS[name], [convert(value)])
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Call(_OPERATORS[type(op)], [convert(left), convert(right)])
            case ast.UnaryOp(ast.Not(), value):
                return Call(operator.not_, [convert(value)])
            case ast.BoolOp(op, values):
                return Call(_OPERATORS[type(op)], [convert(value) for value in values])
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    try:
        return convert(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _fold_expression(expr: Constant | Field | Call) -> Constant | Field | Call:
    if not isinstance(expr, Call):
        return expr
    arguments = [_fold_expression(argument) for argument in expr.arguments]
    if all(isinstance(argument, Constant) for argument in arguments):
        return Constant(expr.function(*(argument.value for argument in arguments)))
    return Call(expr.function, arguments)


def _fold_statement(statement: Output | Branch | Generation | Loop) -> list:
    if isinstance(statement, Output):
        return [Output(_fold_expression(statement.value))]
    if not isinstance(statement, Branch):
        return [type(statement)(fold(statement.body))]
    condition = _fold_expression(statement.test)
    if isinstance(condition, Constant):
        return fold(statement.then if condition.value else statement.otherwise)
    return [Branch(condition, fold(statement.then), fold(statement.otherwise))]


def _compile_expression(expr: Constant | Field | Call) -> Callable[[Turn], Any]:
    if isinstance(expr, Constant):
        return lambda _: expr.value
    if isinstance(expr, Field):
        return FIELDS[expr.name]
    arguments = [_compile_expression(argument) for argument in expr.arguments]
    return lambda turn: expr.function(*[argument(turn) for argument in arguments])


def _compile_statement(
    node: Any, escape: Callable[[str], str]
) -> Callable[[Turn, RenderBuffer], None]:
    match node:
        case Output(Constant(value)):
            text = str(value)
            return lambda _, out: out.write(text)
        case Output(expr):
            evaluate = _compile_expression(expr)
            return lambda turn, out: out.write(escape(str(evaluate(turn))))
        case Branch(condition, then_body, else_body):
            predicate = _compile_expression(condition)
            render_then = _compile_statement(then_body, escape)
            render_else = _compile_statement(else_body, escape)
            return lambda turn, out: (render_then if predicate(turn) else render_else)(
                turn, out
            )
        case Generation(body):
            render_body = _compile_statement(body, escape)

            def render_generation(turn: Turn, out: RenderBuffer) -> None:
                start, span_count = out.length, len(out.spans)
                render_body(turn, out)
                out.spans[span_count:] = [(start, out.length)]

            return render_generation
        case list():
            renderers = [_compile_statement(statement, escape) for statement in node]

            def render_block(turn: Turn, out: RenderBuffer) -> None:
                for render in renderers:
                    render(turn, out)

            return render_block
    raise TemplateError("loops cannot be nested")
