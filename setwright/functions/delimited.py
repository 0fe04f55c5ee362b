"""Delimited text parsing with Spark's regex functions.

All quantifiers are possessive, so matching takes linear time and constant stack space regardless of cell length.
"""

_EXPORT_QUOTED = r'"((?:[^"\\]++|\\["\\]?+)*+)"?+'
_EXPORT_CELL = rf";((?:{_EXPORT_QUOTED})?+[^;]*+)"
_EXPORT_ESCAPE = r'\\(["\\])'

# Fast path: most lines only quote cells that don't need quoting, so they can be split without a per-cell regex.
_EXPORT_SIMPLE_CELL = r'(?>"[^";\\]*+"|[^";]*+)'
_EXPORT_SIMPLE_LINE = rf"\A{_EXPORT_SIMPLE_CELL}(?:;{_EXPORT_SIMPLE_CELL})*+\z"


def _extract_quoted_text(cell: str, quoted_pattern: str, escape: str) -> str:
    return (
        f"regexp_replace(regexp_extract({cell}, {quoted_pattern}, 1), {escape}, '$1')"
    )


def _unquote(cell: str, quoted_pattern: str, escape: str) -> str:
    """Unquote and unescape a cell that starts with a quote. Text after the closing quote is left unchanged."""
    return f"concat({_extract_quoted_text(cell, quoted_pattern, escape)}, regexp_replace({cell}, concat('^', {quoted_pattern}), ''))"


def split_export_line(line: str) -> str:
    """Split an export-format line into an array of cells, converting empty cells to null.

    Cells are separated by ``;`` and never trimmed. A cell that starts with a double quote extends to the closing
    quote or the end of the line. Inside quotes, a backslash escapes a quote or another backslash.
    """
    unquoted_cell = _unquote("_cell", f"r'{_EXPORT_QUOTED}'", f"r'{_EXPORT_ESCAPE}'")
    unquoted_line = f"""replace({line}, '"', '')"""
    cells = f"""CASE WHEN contains({line}, '"') AND {line} NOT RLIKE r'{_EXPORT_SIMPLE_LINE}'
                     THEN transform(regexp_extract_all(concat(';', {line}), r'{_EXPORT_CELL}', 1),
                                    _cell -> nullif(IF(startswith(_cell, '"'), {unquoted_cell}, _cell), ''))
                     WHEN contains(concat(';', {unquoted_line}, ';'), ';;')
                     THEN transform(split({unquoted_line}, ';'), _cell -> nullif(_cell, ''))
                     ELSE split({unquoted_line}, ';') END"""
    # Make the result non-nullable, or a downstream filter on a cell would re-split every line just for a null check.
    return f"coalesce({cells}, array())"


def quoted_record(fields: str) -> str:
    """Serialize an array as a ``;``-delimited record, quoting non-null fields so they parse in strict-quotes mode."""
    quoted_field = (
        r"""concat('"', replace(replace(_field, r'\', r'\\'), '"', r'\"'), '"')"""
    )
    return f"array_join(transform({fields}, _field -> {quoted_field}), ';', '')"


class DialectColumns:
    """Parser for delimited text with a per-row dialect. Each argument must be a non-null SQL expression."""

    def __init__(
        self,
        separator: str,
        quote: str,
        escape: str,
        trim_leading: str,
        strict_quotes: str,
    ):
        self._separator = separator
        self._quote = quote
        self._strict = strict_quotes
        escaped_chars = (
            rf"format_string(r'\x{{%x}}', ascii({char}))"
            for char in (separator, quote, escape)
        )
        self._arguments = ", ".join([*escaped_chars, f"IF({trim_leading}, ' *+', '')"])

    # Regex templates for format_string. Arguments: 1 = separator, 2 = quote, 3 = escape, 4 = leading padding.
    _QUOTED = r"%2$s((?:[^%2$s%3$s]++|%3$s[%2$s%3$s]?+)*+)%2$s?+"
    _FIELD = rf"%4$s((?:{_QUOTED})?+(?:[^%1$s\r\n]++|\r(?!\n))*+)"
    _RECORD = rf"({_FIELD}(?:%1$s{_FIELD})*+)(?:\r?\n|\z)"
    _ESCAPED = r"%3$s([%2$s%3$s])"

    def _pattern(self, template: str) -> str:
        return f"format_string(r'{template}', {self._arguments})"

    def records(self, text: str) -> str:
        """Split text into records at each unquoted LF or CRLF, preserving order and skipping empty lines."""
        return f"array_remove(regexp_extract_all({text}, {self._pattern(self._RECORD)}, 1), '')"

    def fields(self, record: str) -> str:
        """Split a record into fields. An empty field becomes null if unquoted, or an empty string if quoted.

        In strict-quotes mode, text outside quotes is ignored, so every unquoted field is null.
        """
        raw_fields = f"regexp_extract_all(concat({self._separator}, {record}), {self._pattern('%1$s' + self._FIELD)}, 1)"
        unquote_args = (
            "_field",
            self._pattern(self._QUOTED),
            self._pattern(self._ESCAPED),
        )
        value = f"""CASE WHEN NOT startswith(_field, {self._quote}) THEN IF({self._strict}, NULL, nullif(_field, ''))
                         WHEN {self._strict} THEN {_extract_quoted_text(*unquote_args)} ELSE {_unquote(*unquote_args)} END"""
        return f"transform({raw_fields}, _field -> {value})"
