"""Calculation rules and formatting styles for each report version. The defaults produce the current report."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps till setting names to the report header fields they populate.
PRINTED_SETTINGS = {
    "COMP_TITLE": "title",
    "COMP_STREET": "street",
    "COMP_CITY": "city",
    "COMP_PROV": "prov",
    "COMP_POS": "postal",
    "COMP_PHONE_AREA": "phone_area",
    "COMP_PHONE_NUM": "phone_num",
    "GST NUMBER": "tax_number",
    "COMP_HOMEPAGE": "homepage",
    "STANDARD_TC1": "homepage",
}

# The earliest reports used a different key for the tax number and supported only one key for the homepage.
EARLIEST_SETTINGS = {
    **{
        name: header_field
        for name, header_field in PRINTED_SETTINGS.items()
        if name.startswith("COMP_")
    },
    "GST_NUMBER": "tax_number",
}


def _rule_field(description: str) -> bool:
    return field(default=False, metadata={"effect": description})


@dataclass(frozen=True)
class CalculationRules:
    """Options that control how report figures are calculated."""

    coupons_are_sales: bool = _rule_field(
        "leave coupons in retail sales instead of subtracting them"
    )
    rounding_as_recorded: bool = _rule_field(
        "keep the sign under which the till records cash rounding"
    )
    payouts_by_voucher: bool = _rule_field(
        "add up the voucher total of every payout line instead of the line's amount"
    )
    positive_payouts: bool = _rule_field(
        "show the drawer's payout as a positive amount; it is taken off the cash either way"
    )
    cash_and_cards_only: bool = _rule_field(
        "count only cash, debit and credit in the total payment, as the till does"
    )
    reverse_refunds: bool = _rule_field(
        "reverse the sign of the drawer's refund amount"
    )

    @property
    def payout_column(self) -> str:
        return "pay_total" if self.payouts_by_voucher else "line_amt"


@dataclass(frozen=True)
class ReportStyle:
    """Options that control report labels and formatting."""

    cashier_prefix: str = "CASHIER:   "
    always_summary: bool = False
    """Print the all-cashier summary section even if the drawer has only one cashier."""
    show_zero_net_cash: bool = False
    rule_dashes: int = 14
    counts_with_decimals: bool = False
    """Print operator action counts with two decimal places, e.g. ``3.00``."""
    date_pattern: str = "yyyy/MM/dd"
    time_pattern: str = "yyyy/MM/dd'   at 'HH:mm:ss"
    setting_names: Mapping[str, str] = field(default_factory=PRINTED_SETTINGS.copy)
    """Mapping from store setting name to header field."""


CURRENT_RULES = CalculationRules()
TILL_MATCHED_RULES = CalculationRules(
    positive_payouts=True, cash_and_cards_only=True, reverse_refunds=True
)
EARLIEST_RULES = CalculationRules(
    coupons_are_sales=True, rounding_as_recorded=True, payouts_by_voucher=True
)

# Legacy styles preserve the original report wording, including the "CASHER" misspelling.
CURRENT_STYLE = ReportStyle()
TILL_MATCHED_STYLE = ReportStyle(
    cashier_prefix="CASHER:   ",
    show_zero_net_cash=True,
    counts_with_decimals=True,
    time_pattern="yyyy/MM/dd HH:mm:ss",
)
PLAIN_STYLE = ReportStyle(
    cashier_prefix="CASHER:   ",
    show_zero_net_cash=True,
    time_pattern="yyyy-MM-dd HH:mm:ss",
)
STORE_DAY_STYLE = ReportStyle(
    cashier_prefix="CASHER:      ",
    show_zero_net_cash=True,
    rule_dashes=8,
    time_pattern="yyyy/MM/dd' at 'HH:mm:ss",
)
EARLIEST_STYLE = ReportStyle(
    cashier_prefix="CASHER:      ",
    always_summary=True,
    show_zero_net_cash=True,
    rule_dashes=8,
    time_pattern="yyyy/MM/dd' at 'HH:mm:ss",
    setting_names=EARLIEST_SETTINGS,
)

CONVENTIONS = {
    "current": (CURRENT_RULES, CURRENT_STYLE),
    "till-matched": (TILL_MATCHED_RULES, TILL_MATCHED_STYLE),
    "plain": (CURRENT_RULES, PLAIN_STYLE),
    "store-day": (CURRENT_RULES, STORE_DAY_STYLE),
    "earliest": (EARLIEST_RULES, EARLIEST_STYLE),
}
