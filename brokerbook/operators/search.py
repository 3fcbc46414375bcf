"""Search the portfolio, the commission plans and the broker directory.

Each search function evaluates a whole set of named searches in one scan. Filter values enter the query plan as
literals, so they are never parsed as SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    contains,
    date_format,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    trim,
    when,
)

from brokerbook.codes import DIRECT_BROKER_CODE
from brokerbook.functions.logic import ColumnOrName, all_of, any_of
from brokerbook.functions.text import null_to_empty
from brokerbook.operators.access import User
from brokerbook.operators.brokers import with_broker_by_name
from brokerbook.operators.numbering import number_rows
from brokerbook.sources.schemas import names

PAGE_SIZE = 1_000

# Maximum number of plan rows shown in the result grid. Rows beyond the limit are flagged, not dropped.
MAX_GRID_ROWS = 58_000

ANY_BUSINESS_LINE = "AMBOS"

PORTFOLIO_SORT_COLUMNS = names(
    "position_name policy_no product_id host_bond_no start_date end_date share_pct active"
)
PORTFOLIO_DETAIL_COLUMNS = names("""
    business_line holder_tax_id holder_name policy_year bond_no effect_date expiry_date special_issue_rate
    special_renewal_rate
""")
PLAN_COLUMNS = names(
    "position_name territory business_line product_id valid_from valid_to issue_rate renewal_rate"
)


@dataclass(frozen=True, kw_only=True)
class PortfolioSearch:
    """Portfolio search filters. At least one is required, and ``direct_channel`` overrides the broker filter.

    Without a ``user``, no access filter is applied, so even rows with an unknown broker are returned.
    """

    business_lines: Sequence[str] = ()
    policy_no: str | None = None
    host_bond_no: str | None = None
    holder_tax_id: str | None = None
    active_on: date | None = None
    direct_channel: bool = False
    position_name: str | None = None
    user: User | None = None

    def __post_init__(self):
        if not any(value for name, value in vars(self).items() if name != "user"):
            raise ValueError("a portfolio search needs at least one filter")

    def matches(self) -> Column:
        """Return a predicate for the portfolio rows that pass the filters."""
        filters = _build_equality_filters(
            policy_no=self.policy_no,
            host_bond_no=self.host_bond_no,
            holder_tax_id=self.holder_tax_id,
        )
        if self.business_lines:
            filters.append(col("business_line").isin(*self.business_lines))
        if self.active_on:
            filters.append(_is_in_force(self.active_on))
        if self.direct_channel:
            filters.append(col("position_name").startswith(f"{DIRECT_BROKER_CODE}-"))
        else:
            filters += _build_equality_filters(position_name=self.position_name)
        return all_of(filters)


@dataclass(frozen=True, kw_only=True)
class PlanSearch:
    """Search filters for the commission plans in force on ``day``. Without a ``user``, no access filter is applied."""

    day: date = field(default_factory=date.today)
    business_unit: str | None = None
    position_name: str | None = None
    business_line: str | None = ANY_BUSINESS_LINE
    territory: str | None = None
    manager: str | None = None
    product_id: str | None = None
    user: User | None = None

    def matches(self) -> Column:
        """Return a predicate for the plans that pass the filters and are visible to the user. Requires broker columns."""
        filters = _build_equality_filters(
            business_unit=self.business_unit,
            position_name=self.position_name,
            business_line=(
                None if self.business_line == ANY_BUSINESS_LINE else self.business_line
            ),
            territory=self.territory,
            product_id=self.product_id,
        )
        if self.manager:
            filters.append(trim("manager") == self.manager.strip(" "))
        return all_of([_is_in_force(self.day), _is_visible_to(self.user), *filters])


def search_portfolio(
    portfolio: DataFrame,
    brokers: DataFrame,
    searches: Mapping[str, PortfolioSearch],
    details: Sequence[str] = PORTFOLIO_DETAIL_COLUMNS,
) -> DataFrame:
    """Return the portfolio rows matching each named search, paginated in broker and policy order.

    ``details`` lists the portfolio columns to include after the sort columns.
    """
    paginated = _paginate(
        _match_portfolio_rows(portfolio, brokers, searches, details),
        [*PORTFOLIO_SORT_COLUMNS, *details, "copy"],
    )
    return paginated.select(
        "search_name", "result_no", "page_no", *_get_portfolio_columns(details)
    )


def get_portfolio_page(
    portfolio: DataFrame, brokers: DataFrame, search: PortfolioSearch, page_no: int = 1
) -> DataFrame:
    """Return one page of a portfolio search. Each task keeps only its top rows, so early pages avoid a full sort."""
    matched = _match_portfolio_rows(
        portfolio, brokers, {"": search}, PORTFOLIO_DETAIL_COLUMNS
    )
    page_rows = _get_page(
        matched, [*PORTFOLIO_SORT_COLUMNS, *PORTFOLIO_DETAIL_COLUMNS], page_no
    )
    return page_rows.select(*_get_portfolio_columns(PORTFOLIO_DETAIL_COLUMNS))


def search_plans(brokers: DataFrame, searches: Mapping[str, PlanSearch]) -> DataFrame:
    """Return the commission rates matching each named search, paginated in broker order."""
    paginated = _paginate(_match_plans(brokers, searches), _get_plan_sort_order())
    within_cap = (col("result_no") <= MAX_GRID_ROWS).alias("within_cap")
    return paginated.select(
        "search_name", "result_no", "page_no", within_cap, *PLAN_COLUMNS
    )


def get_plan_page(
    brokers: DataFrame, search: PlanSearch, page_no: int = 1
) -> DataFrame:
    """Return one page of a commission rate search, using the same approach as :func:`get_portfolio_page`."""
    return _get_page(
        _match_plans(brokers, {"": search}), _get_plan_sort_order(), page_no
    ).select(*PLAN_COLUMNS)


def search_brokers(
    brokers: DataFrame, search_texts: Sequence[str], users: Mapping[str, User]
) -> DataFrame:
    """For each text and named user, return the visible brokers whose key, tax id or name contains it, ignoring case."""
    matched = _match_brokers(brokers, search_texts, users)
    return number_rows(
        matched, ["search_text", "user_scope"], ["label", "position_id"], "result_no"
    )


def find_brokers(
    brokers: DataFrame, text: str, department: str, role: str, name: str | None = None
) -> DataFrame:
    """Search the broker directory for a single user and order the results by label."""
    matched = _match_brokers(brokers, [text], {role: User(department, role, name)})
    return matched.select("position_id", "label").orderBy("label", "position_id")


def page(results: DataFrame, page_no: int) -> DataFrame:
    """Return the given page of each search, ordered by search name and result number."""
    return results.where(col("page_no") == page_no).orderBy("search_name", "result_no")


def _match_portfolio_rows(
    portfolio: DataFrame,
    brokers: DataFrame,
    searches: Mapping[str, PortfolioSearch],
    details: Sequence[str],
) -> DataFrame:
    filters = {name: search.matches() for name, search in searches.items()}
    # Assigned right after the scan, this id is stable across retries. It lets duplicate rows span range partitions.
    candidates = portfolio.where(any_of(filters.values())).withColumn(
        "copy", monotonically_increasing_id()
    )
    candidates = with_broker_by_name(
        candidates, brokers, "first_name", "surname", "territory", "manager"
    )
    matched = _explode_matching_labels(
        candidates,
        "search_name",
        {
            name: filters[name] & _is_visible_to(searches[name].user)
            for name in searches
        },
    )
    broker_name = concat(
        null_to_empty("first_name"), lit(" "), null_to_empty("surname")
    )
    return matched.withColumn("broker_name", broker_name).select(
        "search_name", *_get_portfolio_columns(details), "copy"
    )


def _get_portfolio_columns(details: Sequence[str]) -> list[str]:
    return ["position_name", "broker_name", *PORTFOLIO_SORT_COLUMNS[1:], *details]


def _match_plans(brokers: DataFrame, searches: Mapping[str, PlanSearch]) -> DataFrame:
    broker_columns = [
        "position_id",
        "position_name",
        "business_unit",
        "territory",
        "manager",
    ]
    plans = brokers.selectExpr(
        *broker_columns, "posexplode(plans) AS (place, plan)"
    ).selectExpr(*broker_columns, "place", "plan.*")
    matched = _explode_matching_labels(
        plans,
        "search_name",
        {name: search.matches() for name, search in searches.items()},
    )
    date_columns = {"valid_from": "start_date", "valid_to": "end_date"}
    formatted = matched.withColumns(
        {
            name: date_format(source, "dd/MM/yyyy")
            for name, source in date_columns.items()
        }
    )
    return formatted.select("search_name", *PLAN_COLUMNS, "position_id", "place")


def _get_plan_sort_order() -> list[ColumnOrName]:
    return ["position_name", desc_nulls_last("business_line"), "position_id", "place"]


def _match_brokers(
    brokers: DataFrame, search_texts: Sequence[str], users: Mapping[str, User]
) -> DataFrame:
    label = expr(
        "broker || '-' || subkey || ' ' || tax_id || ' ' || coalesce(first_name, '') || ' ' || surname"
    )
    text_filters = {
        text: contains(lower("label"), lower(lit(text))) for text in search_texts
    }
    matched = _explode_matching_labels(
        brokers.withColumn("label", label), "search_text", text_filters
    )
    matched = _explode_matching_labels(
        matched, "user_scope", {name: user.sees() for name, user in users.items()}
    )
    return matched.select("search_text", "user_scope", "position_id", "label")


def _get_page(
    df: DataFrame, order_by: Sequence[ColumnOrName], page_no: int
) -> DataFrame:
    return df.orderBy(*order_by).offset((page_no - 1) * PAGE_SIZE).limit(PAGE_SIZE)


def _build_equality_filters(**values: str | None) -> list[Column]:
    return [col(name) == value for name, value in values.items() if value]


def _is_in_force(day: date) -> Column:
    return (col("start_date") < day) & (col("end_date") > day)


def _is_visible_to(user: User | None) -> Column:
    return user.sees() if user else lit(True)


def _explode_matching_labels(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per condition it matches, with that condition's label in ``label_column``."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return (
        df.where(any_of(conditions.values()))
        .withColumn(label_column, explode(labels))
        .where(isnotnull(label_column))
    )


def _paginate(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    numbered = number_rows(df, ["search_name"], order_by, "result_no")
    return numbered.withColumn("page_no", expr(f"(result_no - 1) DIV {PAGE_SIZE} + 1"))
