"""White space, letter case and column names."""

from __future__ import annotations

from spokewatch.functions.sql import literal

# The characters with the Unicode White_Space property.
_ASCII_SPACE = "\t\n\v\f\r "
WHITE_SPACE = _ASCII_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(value: str) -> str:
    """``value`` without the Unicode white space around it; ``trim`` removes only spaces."""
    # The time goes into searching the characters, so plain ASCII text gets the short list.
    is_ascii = f"length({value}) = octet_length({value})"
    return f"btrim({value}, IF({is_ascii}, {literal(_ASCII_SPACE)}, {literal(WHITE_SPACE)}))"


def normalize_text(value: str) -> str:
    """``value`` in the form in which case and outer spaces don't matter."""
    return f"upper(trim({value}))"


def all_non_empty(*values: str) -> str:
    """Whether each of the values is neither null nor empty."""
    return (
        "("
        + " AND ".join(f"{value} IS NOT NULL AND {value} <> ''" for value in values)
        + ")"
    )


def column_name(header: str) -> str:
    """The column that a header name or message key stands for: ``Occ Date`` is ``occ_date``."""
    return f"replace(lower({strip(header)}), ' ', '_')"


def normalize_name(header: str) -> str:
    """:func:`column_name` for a name that is at hand in Python."""
    return header.strip(WHITE_SPACE).lower().replace(" ", "_")


def digest(value: str) -> str:
    """The SHA-256 of a text, which stands in for it wherever only its identity must travel."""
    return f"unhex(sha2({value}, 256))"
