"""Naive reference implementation of the portfolio rules: a single list of rows, rescanned for every movement."""

from datetime import date, timedelta

RATE_COLUMNS = ("special_issue_rate", "special_renewal_rate")
POLICY_KEY = ("policy_no", "product_id")
BOND_KEY = (*POLICY_KEY, "bond_no", "host_bond_no")


def apply_credit(portfolio, movements):
    rows = [dict(row) for row in portfolio if row["business_line"] == "CREDITO"]
    for movement in _sort_pending_movements(movements):
        share = movement["broker_share"]
        movement = movement | {
            "share_pct": None if share is None else share * 100,
            "active": (
                0
                if movement["start_date"] is not None
                and movement["start_date"] == movement["end_date"]
                else 1
            ),
        }
        if movement["movement_type"] == 2:
            _renew_credit(rows, movement)
        else:
            _apply_amendment(rows, movement, POLICY_KEY, year=("policy_year",))
    return rows


def apply_surety(portfolio, movements):
    rows = [dict(row) for row in portfolio if row["business_line"] == "CAUCION"]
    for movement in _sort_pending_movements(movements):
        end_date = (
            date(2200, 1, 1)
            if movement["expiry_date"] == date(2099, 12, 31)
            else movement["expiry_date"]
        )
        movement = movement | {
            "start_date": movement["effect_date"],
            "end_date": end_date,
            "share_pct": 100,
            "active": 1,
        }
        if movement["movement_type"] != 2:
            _apply_amendment(rows, movement, BOND_KEY, year=())
            continue
        for position in _get_position_names(
            _get_source_rows(_filter_matching(rows, movement, *BOND_KEY)), movement
        ):
            renewal = movement | {"position_name": position}
            _upsert(
                rows,
                _filter_matching(
                    rows,
                    renewal,
                    *BOND_KEY,
                    "position_name",
                    "start_date",
                    "effect_date"
                ),
                renewal,
            )
    return rows


def _apply_amendment(rows, movement, key_columns, year):
    matched_rows = _filter_matching(rows, movement, *key_columns)
    if movement["movement_type"] == 3:
        position_rows = _filter_matching(
            matched_rows, movement, "position_name", "start_date", *year
        )
        if any(
            row["expiry_date"] is not None
            and row["expiry_date"] > movement["expiry_date"]
            for row in position_rows
        ):
            for row in matched_rows:
                if row["active"] == 2:
                    row["start_date"] = row["effect_date"] = movement[
                        "expiry_date"
                    ] + timedelta(days=1)
    position_rows = _filter_matching(
        matched_rows, movement, "position_name", "start_date"
    )
    targets = _filter_matching(position_rows, movement, "effect_date")
    if movement["movement_type"] == 3:
        targets += _filter_matching(position_rows, movement, "expiry_date", *year)
    _upsert(rows, targets, movement)


def _renew_credit(rows, movement):
    policy_rows = _filter_matching(rows, movement, *POLICY_KEY)
    latest_year = max(
        (row["policy_year"] for row in policy_rows if row["policy_year"] is not None),
        default=None,
    )
    sources = _get_source_rows(
        _filter_matching(policy_rows, {"policy_year": latest_year}, "policy_year")
    )
    for position in _get_position_names(sources, movement):
        renewal = movement | {"position_name": position}
        position_sources = _filter_matching(sources, renewal, "position_name")
        latest = _max_by(position_sources, "start_date", "end_date")
        if (
            latest
            and None not in (latest["start_date"], movement["start_date"])
            and latest["start_date"] > movement["start_date"]
        ):
            renewal |= {
                "start_date": latest["start_date"],
                "end_date": latest["end_date"],
            }
        targets = [row for row in position_sources if row["active"] == 2]
        targets += _filter_matching(
            policy_rows, renewal, "position_name", "policy_year"
        )
        _upsert(rows, targets, renewal | ({"active": 1} if targets else {}))


def _upsert(rows, targets, values):
    for row in targets:
        row.update(values)
    if not targets:
        rate_source = (
            _max_by(
                _filter_matching(rows, values, *POLICY_KEY, "position_name"),
                "expiry_date",
                *RATE_COLUMNS
            )
            or {}
        )
        rows.append(
            values | {name: rate_source.get(name) or None for name in RATE_COLUMNS}
        )


def _sort_pending_movements(movements):
    return sorted(
        (m for m in movements if m["state"] == "PENDIENTE"),
        key=lambda m: (m["batch"], m["row_id"]),
    )


def _filter_matching(rows, values, *columns):
    for name in columns:
        rows = [
            row
            for row in rows
            if values[name] is not None and row[name] == values[name]
        ]
    return rows


def _get_source_rows(rows):
    return [row for row in rows if row["active"] == 2] or [
        row for row in rows if row["active"] == 1
    ]


def _get_position_names(sources, movement):
    return sorted({row["position_name"] for row in sources} - {None}) or [
        movement["position_name"]
    ]


def _max_by(rows, *columns):
    return max(
        rows,
        key=lambda row: [() if row[name] is None else (row[name],) for name in columns],
        default=None,
    )
