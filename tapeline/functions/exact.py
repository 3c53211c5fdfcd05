"""Order-independent summation of prices and quantities, for all finite doubles.

Exchanges quote at most eight decimal places, so each amount is treated as a decimal with scale 8. It is split into
*digits*, an unscaled integer that fits in a long, and a base-10 *exponent*, which is -8 for values below ten billion.
Digits are summed exactly, grouped by exponent. A second, small aggregation then combines these subtotals into a
*total*, a struct of digits and exponent. A total keeps 16 decimal places or 32 significant digits, whichever is
coarser. That is twice the precision of the double it is finally converted to.

The functions return SQL strings, so the SQL and DataFrame reports share one definition.
"""

from collections.abc import Iterable

AMOUNT_SCALE = 8
SIGNIFICANT_DIGITS = 32

_HALF_DIGITS = 9
_SLICE_BITS = 21
_FINEST_EXPONENT = -2 * AMOUNT_SCALE


def split(*amount_cols: str) -> list[str]:
    """Split each amount into `<name>_digits` and `<name>_exponent`, rounding half up to eight decimal places."""
    columns = []
    for name in amount_cols:
        # Casting a double to a decimal goes through a string; plain arithmetic is exact for up to 15 digits.
        columns.append(f"""CASE
            WHEN abs({name}) < 1e7 AND rint({name} * 1e8) / 1e8 = {name} THEN bigint(rint({name} * 1e8))
            WHEN abs({name}) < 1e10 THEN bigint(CAST({name} AS DECIMAL(19, 8)) * {10**8})
            ELSE bigint(CAST(substring_index(string({name}), 'E', 1) AS DECIMAL(18, 17)) * {10**17})
        END AS {name}_digits""")
        exponent = f"int(substring_index(string({name}), 'E', -1)) - 17"
        columns.append(
            f"IF(abs({name}) < 1e10, {-AMOUNT_SCALE}, {exponent}) AS {name}_exponent"
        )
    return columns


def subtotal(digits: str) -> str:
    """Return an aggregate that sums a long expression as a decimal. The caller must group by exponent.

    The value is summed in three bit slices, since adding longs is many times faster than adding wide decimals. Each
    slice can accumulate four trillion terms without overflow.
    """
    slices = {
        shift: f"shiftright({digits}, {shift}) & {2**_SLICE_BITS - 1}"
        for shift in (0, _SLICE_BITS)
    }
    slices[2 * _SLICE_BITS] = f"shiftright({digits}, {2 * _SLICE_BITS})"
    return " + ".join(f"sum({bits}) * {2**shift}BD" for shift, bits in slices.items())


def notional_subtotals() -> list[str]:
    """Return three partial-product sums of price * quantity, each offset by nine digits. Group by both exponents."""
    (price_high, price_low), (quantity_high, quantity_low) = (
        (
            f"({name}_digits div {10**_HALF_DIGITS})",
            f"({name}_digits % {10**_HALF_DIGITS})",
        )
        for name in ("price", "quantity")
    )
    partial_products = (
        f"{price_low} * {quantity_low}",
        f"{price_low} * {quantity_high} + {price_high} * {quantity_low}",
        f"{price_high} * {quantity_high}",
    )
    return [
        f"{subtotal(product)} AS product_{index}"
        for index, product in enumerate(partial_products)
    ]


def total(subtotal_expr: str, amount_col: str) -> str:
    """Return an aggregate that combines a group's per-exponent subtotals of `amount_col` into a total."""
    return _sum_terms(
        f"collect_list({_decimal_struct(subtotal_expr, f'{amount_col}_exponent')})"
    )


def notional_total() -> str:
    """Return an aggregate that combines a group's `notional_subtotals` into a total."""
    exponent = "price_exponent + quantity_exponent"
    terms = [
        _decimal_struct(f"product_{index}", f"{exponent} + {_HALF_DIGITS * index}")
        for index in range(3)
    ]
    return _sum_terms(f"flatten(collect_list(array({', '.join(terms)})))")


def row_total(subtotals: Iterable[tuple[str, int]]) -> str:
    """Combine (subtotal, exponent) pairs within a single row into a total."""
    return _sum_terms(
        f"array({', '.join(_decimal_struct(digits, exponent) for digits, exponent in subtotals)})"
    )


def mean(total_expr: str, count: str) -> str:
    """Divide a total by a count. The quotient is truncated, not rounded, so it never crosses a rounding boundary."""
    quotient = f"CAST(({total_expr}.digits - {total_expr}.digits % {count}) / {count} AS DECIMAL(38, 0))"
    return _decimal_struct(quotient, f"{total_expr}.exponent")


def to_double(total_expr: str) -> str:
    """Convert a total to the nearest double."""
    return f"double({_to_scientific_notation(total_expr)})"


def round_total(total_expr: str, scale: int) -> str:
    """Round a total once, half up, and cast to double. Totals that overflow a decimal have no such places to round."""
    return f"coalesce(double(TRY_CAST({_to_scientific_notation(total_expr)} AS DECIMAL(38, {scale}))), {to_double(total_expr)})"


def round_amount(amount: str, scale: int) -> str:
    """Round a single price or quantity half up, as a double. Values that overflow a decimal are left unchanged."""
    return f"coalesce(double(round(TRY_CAST({amount} AS DECIMAL(37, {AMOUNT_SCALE})), {scale})), {amount})"


def _decimal_struct(digits: str, exponent: str | int) -> str:
    return f"named_struct('digits', {digits}, 'exponent', {exponent})"


def _to_scientific_notation(number: str, exponent_offset: str = "0") -> str:
    return f"concat(string({number}.digits), 'E', string({number}.exponent - {exponent_offset}))"


def _sum_terms(terms: str) -> str:
    magnitude = "array_max(transform(terms, term -> length(string(abs(term.digits))) + term.exponent))"
    digits = f"""aggregate(terms, CAST(0 AS DECIMAL(38, 0)),
                           (so_far, term) -> so_far + CAST({_to_scientific_notation("term", "unit")} AS DECIMAL(38, 0)))"""
    # Calling transform on a single-element array binds that element to a name, like a let expression.
    return f"""transform(array(filter({terms}, term -> term.digits != 0)), terms ->
        transform(array(greatest({_FINEST_EXPONENT}, {magnitude} - {SIGNIFICANT_DIGITS})), unit ->
            {_decimal_struct(digits, "unit")})[0])[0]"""
