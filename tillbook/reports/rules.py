"""The three rule sets for revenue reporting. On valid data, their results differ only by rounding."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName, as_column
from tillbook.functions.money import amount_or_zero, null_to_zero, round_money
from tillbook.quality.validation import is_valid_customer, is_valid_sale


@dataclass(frozen=True)
class ReportRules:
    """Validation, null handling and display settings for a report.

    Attributes:
        validate: Exclude invalid rows. A valid sale with a null id is summed but not counted.
        for_display: Round monetary values to cents and replace null sums with 0.
        null_ids_match: Use a null-safe join, so a sale with a null customer id matches every customer with a null id.
    """

    name: str
    validate: bool = False
    for_display: bool = False
    null_ids_match: bool = False

    def admits_sale(self) -> Column:
        """Return the predicate for including a sale in the report."""
        return is_valid_sale() if self.validate else F.lit(True)

    def admits_customer(self) -> Column:
        """Return the predicate for including a customer document in the report."""
        return is_valid_customer() if self.validate else F.lit(True)

    def counts_sale(self) -> Column:
        """Return the predicate for whether an included sale contributes to the sale count."""
        return F.col("id").isNotNull() if self.validate else F.lit(True)

    def show_sum(self, total: ColumnOrName) -> Column:
        """Return a quantity total, with null replaced by 0 if ``for_display`` is set."""
        return null_to_zero(total) if self.for_display else as_column(total)

    def show_price(self, price: ColumnOrName) -> Column:
        """Return a mean price, rounded to cents if ``for_display`` is set."""
        return round_money(price) if self.for_display else as_column(price)

    def show_revenue(self, revenue: ColumnOrName) -> Column:
        """Return a revenue total, rounded to cents with null replaced by 0 if ``for_display`` is set."""
        return (
            amount_or_zero(round_money(revenue))
            if self.for_display
            else as_column(revenue)
        )


CLEAN_RULES = ReportRules("clean", validate=True)
RAW_RULES = ReportRules("raw")
SERVED_RULES = ReportRules("served", for_display=True, null_ids_match=True)
