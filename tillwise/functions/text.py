"""Text handling for hand-typed values: whole numbers, customer ids and printable bill lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: '٣', '1,000', '2.5' and 'two' are not whole numbers.
# ``\z`` is the very end; ``$`` would also match before a final line break.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_whole_number(text: Column | str, to: str = "bigint") -> Column:
    """Read typed text as an integer of type ``to``.

    Leading and trailing spaces are ignored; anything but an optional sign and ASCII digits, and any
    value outside the range of ``to``, gives NULL instead of failing the job.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast(to))


def parse_iso_date(text: Column | str) -> Column:
    """Read typed text as a calendar date of the years 0001 to 9999, written YYYY-MM-DD in ASCII digits.

    Leading and trailing spaces are ignored; any other text, and dates that do not exist, give NULL.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(ISO_DATE_PATTERN), trimmed.try_cast("date"))


def folded(text: Column | str) -> Column:
    """The text without outer white space and in lower case, for comparing what people typed."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


def canonical_customer_id(customer_id: Column | str) -> Column:
    """The id with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(customer_id), r"^\s+|\s+$", ""))


def bill_line_text(item: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """A printable purchase line such as ``'Fig - 3 pcs - Rs 40 each'``."""
    return F.concat(
        _col(item),
        F.lit(" - "),
        _col(quantity).cast("string"),
        F.lit(" pcs - Rs "),
        _col(price).cast("string"),
        F.lit(" each"),
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
