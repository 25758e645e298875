"""Definitions of all API endpoints the club ingests, grouped by service.

Paths, parameter names, page sizes and rate limits are defined by each service. Base URLs and
credentials are deployment-specific and are configured on the transport.
"""

from functools import partial

from clubflow.functions.values import MONEY
from clubflow.sources.api.feed import Feed
from clubflow.sources.api.paging import (
    ChangeCursor,
    CountedPages,
    Keyset,
    LinkHeader,
    NextToken,
    NextUrl,
    OffsetPages,
    PolledReport,
    ReportRows,
    Scroll,
    UntilEndFlag,
    UntilNoContent,
    UntilNoNextHeader,
    UntilTotal,
)
from clubflow.transport import RateLimit

QUOTAS = {
    "gate": RateLimit(1, 5),
    "raffle": RateLimit(5, 45, max_tasks=5),
    "social": RateLimit(15, 900),
    "stock": RateLimit(2, 1),
}

TICKET_ENDPOINTS = (
    "attendance",
    "attribution",
    "clients",
    "installments",
    "manifests",
    "payments",
    "pricing",
    "products",
    "sales",
)

# Metrics in the daily web analytics report, using the API's names.
WEB_METRICS = (
    "activeUsers",
    "newUsers",
    "totalUsers",
    "sessions",
    "screenPageViews",
    "conversions",
    "engagedSessions",
    "eventCount",
    "eventValue",
    "userEngagementDuration",
)
# Report request defaults, which a pull can override through `params`.
WEB_DIMENSION = "sessionDefaultChannelGroup"
PAYOUT_REPORT_TYPE = "balance_change_from_activity.itemized.3"
PAYOUT_COLUMNS = {
    "transaction_id": "string",
    "created": "timestamp_ntz",
    "category": "string",
    "gross": MONEY,
    "fee": MONEY,
    "description": "string",
}


def _build_feed(
    service: str, name: str, url: str, records: str | None = None, **settings
) -> Feed:
    return Feed(f"{service}_{name}", service, url, records, **settings)


def _ticketing_feeds() -> list[Feed]:
    return [
        _build_feed(
            "ticket", name, name, "data", paging=ChangeCursor(), params={"limit": 1000}
        )
        for name in TICKET_ENDPOINTS
    ]


def _turnstile_feeds() -> list[Feed]:
    paged_feed = partial(
        _build_feed,
        "gate",
        records="data",
        paging=CountedPages("statistics.numberOfPages", param="PageNumber"),
        params={
            "PageSize": 1000,
            "FromDateTime": "{day}T00:00:00",
            "ToDateTime": "{day}T23:59:59",
        },
        method="POST",
        params_in="json",
    )
    return [
        paged_feed("attendance", "TimeAttendanceInformation_Paging/"),
        paged_feed("events", "EventInformation_PagingStatistics/"),
        paged_feed("members", "MemberInformation_PagingStatistics/"),
        paged_feed("tickets", "TicketInformation_PagingStatistics/"),
    ]


def _web_shop_feeds() -> list[Feed]:
    shop_feed = partial(_build_feed, "shop", params={"limit": 50})
    v3_feed = partial(
        shop_feed, records="data", paging=CountedPages("meta.pagination.total_pages")
    )
    v2_feed = partial(shop_feed, records="", paging=UntilNoContent())
    return [
        v3_feed("brands", "v3/catalog/brands"),
        v3_feed("categories", "v3/catalog/categories"),
        v3_feed("products", "v3/catalog/products"),
        v3_feed("variants", "v3/catalog/variants"),
        v3_feed("customers", "v3/customers"),
        v3_feed("customer_addresses", "v3/customers/addresses"),
        v3_feed("subscribers", "v3/customers/subscribers"),
        v3_feed("order_transactions", "v3/orders/{key}/transactions"),
        v2_feed("customer_groups", "v2/customer_groups"),
        v2_feed("orders", "v2/orders"),
        v2_feed("order_coupons", "v2/orders/{key}/coupons"),
        v2_feed("order_products", "v2/orders/{key}/products"),
    ]


def _raffle_feeds() -> list[Feed]:
    paged_feed = partial(
        _build_feed,
        "raffle",
        records="items",
        paging=CountedPages("totalPages", default=1),
    )
    page_size_params = {"count": 5000}
    date_params = {"minDate": "{day}", "maxDate": "{day}", **page_size_params}
    timestamp_params = {
        "minDate": "{day}T00:00:00.000000Z",
        "maxDate": "{day}T23:59:59.000000Z",
        **page_size_params,
    }
    return [
        paged_feed("customers", "reports/customers", params=page_size_params),
        paged_feed("event_details", "reports/events/details", params=date_params),
        paged_feed("locations", "reports/locations", params=page_size_params),
        paged_feed("nonprofits", "reports/nonprofits", params=page_size_params),
        paged_feed("sales", "reports/sales", params=timestamp_params),
    ]


def _concession_feeds() -> list[Feed]:
    paged_feed = partial(
        _build_feed, "concession", records="results", paging=UntilEndFlag()
    )
    order_filters = {
        "start_range": "{day}T00:00:00Z",
        "end_range": "{day}T23:59:59Z",
        "payment_status": list(range(1, 9)),
    }
    return [
        paged_feed("menus", "menus"),
        paged_feed("orders", "orders", params=order_filters, params_in="json"),
    ]


def _mailing_list_feeds() -> list[Feed]:
    return [
        _build_feed(
            "mail", "lists", "lists", "lists", paging=OffsetPages("total_items")
        ),
        _build_feed(
            "mail",
            "members",
            "lists/{key}/members",
            "members",
            paging=OffsetPages("total_items"),
        ),
    ]


def _form_feeds() -> list[Feed]:
    paged_feed = partial(_build_feed, "form", paging=CountedPages("pages", default=1))
    page_size_params = {"per_page": 100}
    submission_params = {"data": "true", "expand_data": "true", **page_size_params}
    return [
        paged_feed("folders", "folder.json", "folders", params=page_size_params),
        paged_feed("forms", "form.json", "forms", params=page_size_params),
        paged_feed(
            "list", "form.json", "forms", params={"folder": "{key}", **page_size_params}
        ),
        paged_feed(
            "submissions",
            "form/{key}/submission.json",
            "submissions",
            params=submission_params,
        ),
    ]


def _dashboard_feeds() -> list[Feed]:
    dashboard_feed = partial(_build_feed, "dashboard")
    paged_feed = partial(dashboard_feed, paging=UntilTotal())
    return [
        paged_feed("group_list", "groups", "groups.group"),
        paged_feed("jobs", "jobs", "jobs.job"),
        paged_feed("projects", "projects", "projects.project"),
        paged_feed("refresh_tasks", "tasks/extractRefreshes", "tasks.task"),
        paged_feed("schedules", "schedules", "schedules.schedule"),
        paged_feed("usage", "usage-stats", "usageStats.usageStat"),
        paged_feed("users", "users", "users.user"),
        paged_feed("views", "views", "views.view", params={"fields": "_all_"}),
        paged_feed(
            "workbooks", "workbooks", "workbooks.workbook", params={"fields": "_all_"}
        ),
        dashboard_feed("groups", "groups/{key}/users"),
        dashboard_feed("job_details", "jobs/{key}"),
        dashboard_feed("project_permissions", "projects/{key}/permissions"),
        dashboard_feed("workbook_permissions", "workbooks/{key}/permissions"),
    ]


def _stock_feeds() -> list[Feed]:
    paged_feed = partial(_build_feed, "stock", records="", paging=UntilNoNextHeader())
    return [
        paged_feed("dimensions", "dimensions"),
        paged_feed("items", "items"),
        paged_feed("recipes", "recipes"),
        paged_feed("recipe_types", "recipetypes"),
    ]


def _fan_engagement_feeds() -> list[Feed]:
    fan_feed = partial(_build_feed, "fan")
    keyset_paging = Keyset("meta.max_activity_id", "min_activity_id")
    creation_date_params = {
        "min_creation_date": "{day:%m/%d/%y}",
        "max_creation_date": "{day:%m/%d/%y}",
    }
    return [
        fan_feed(
            "activities",
            "crm/activities",
            "data",
            paging=keyset_paging,
            params={"limit": 200},
        ),
        fan_feed("businesses", "crm/businesses"),
        fan_feed("campaigns", "crm/campaigns"),
        fan_feed(
            "profiles", "crm/fans", "data", paging=Scroll(), params={"limit": 200}
        ),
        fan_feed("trackers", "trackers", params=creation_date_params, daily=True),
    ]


def _social_media_feeds() -> list[Feed]:
    social_feed = partial(_build_feed, "social")
    paged_feed = partial(social_feed, paging=NextToken("next_page"))
    date_params = {"start_date": "{day}", "end_date": "{day}"}
    report_feed = partial(social_feed, daily=True, params=date_params)
    search_params = {"entity_id": "{key}", "search_date": "{day}"}
    entity_fields = ("entity_id", "entity.entity_name", "start_date", "end_date")
    return [
        social_feed("teams", "teams/{key}"),
        social_feed(
            "venues", "venues", "venues", params={"team": "{key}"}, parents=("team",)
        ),
        paged_feed("brands", "brands", "brands", params={"sponsoring": "{key}"}),
        paged_feed("insights", "user/insights/delivered", "delivered_insights"),
        paged_feed("people", "people", "people", params={"team": "{key}"}),
        paged_feed(
            "posts",
            "posts",
            "posts",
            params={"entity": "{key}", **date_params},
            daily=True,
            no_data="post_count",
        ),
        paged_feed(
            "sponsor_posts",
            "reports/sponsors/{key}/posts",
            params={"author": "totals", **date_params},
            daily=True,
        ),
        report_feed(
            "audience",
            "audiences/{key}",
            "mediums",
            params={"day": "{day}"},
            below=("channels",),
            parents=("day", "mediums.medium"),
        ),
        report_feed(
            "assets",
            "reports/assets/{key}",
            "entity.by_asset",
            parents=entity_fields,
            required="entity_id",
        ),
        report_feed(
            "scenes",
            "reports/scene_value/{key}",
            "entity.scenes",
            parents=("entity.id", "end_date", "post_branding"),
        ),
        report_feed(
            "engagement",
            "reports/daily_engagement/{key}",
            "by_day",
            below=("by_medium",),
            parents=("end_date", "by_day.game_day"),
        ),
        *(
            report_feed(
                f"{medium}_demographics",
                "demographics/channel",
                params={**search_params, "medium_name": medium},
            )
            for medium in ("facebook", "twitter", "instagram")
        ),
        report_feed("entity_demographics", "demographics/entity", params=search_params),
        report_feed(
            "viewer_demographics",
            "reports/viewership_demographics/{key}",
            params={**date_params, "breakdown": "channel"},
        ),
        report_feed("custom_report", "reports/custom_reports/{key}"),
        report_feed("ranking", "reports/global_ranking/{key}"),
        report_feed("sponsors", "reports/sponsors/{key}"),
        *(
            report_feed(f"{medium}_streaming", f"reports/{medium}_report/{{key}}")
            for medium in ("youtube", "twitch", "huya")
        ),
    ]


def _hiring_feeds() -> list[Feed]:
    paged_feed = partial(_build_feed, "job", records="", paging=LinkHeader())
    return [
        paged_feed("applications", "applications"),
        paged_feed("candidates", "candidates"),
        paged_feed("openings", "jobs"),
        paged_feed("posts", "job_posts"),
        _build_feed("job", "application", "applications/{key}"),
        _build_feed("job", "candidate", "candidates/{key}"),
        _build_feed("job", "opening", "jobs/{key}"),
        _build_feed("job", "post", "job_posts/{key}"),
    ]


def _advertising_feeds() -> list[Feed]:
    audience_fields = "operation_status,time_updated,approximate_count_lower_bound,approximate_count_upper_bound"
    return [
        _build_feed("ad", "audience", "/{key}", params={"fields": audience_fields}),
        _build_feed(
            "ad",
            "lead_forms",
            "{key}/leadgen_forms",
            "data",
            paging=NextUrl("paging.next"),
        ),
        _build_feed(
            "ad", "leads", "{key}/leads", "data", paging=NextUrl("paging.next")
        ),
    ]


def _league_feeds() -> list[Feed]:
    league_feed = partial(_build_feed, "league")
    return [
        league_feed("boxscore", "game/{key}/boxscore"),
        league_feed("game_statuses", "gameStatus", ""),
        league_feed("game_types", "gameTypes", ""),
        league_feed("linescore", "game/{key}/linescore"),
        league_feed("people", "people/{key}"),
        league_feed("positions", "positions", ""),
        league_feed(
            "schedule",
            "schedule",
            "dates",
            params={"date": "{day}"},
            daily=True,
            below=("games",),
            first_record_only=True,
        ),
        league_feed("seasons", "seasons", "seasons"),
        league_feed(
            "standings",
            "standings",
            params={"season": "{key}", "standingsType": "byLeague"},
        ),
        league_feed("teams", "teams", "teams"),
        league_feed("venues", "venues", "venues"),
    ]


def _parking_feeds() -> list[Feed]:
    parking_feed = partial(_build_feed, "parking")
    report_polling = PolledReport(
        "report/{key}/status/{run}",
        run_id="fileIdentifier",
        pending="PENDING",
        succeeded="COMPLETED",
        file_url="url",
        max_polls=30,
        poll_seconds=2,
    )
    return [
        parking_feed("customers", "externalCustomers/{key}"),
        parking_feed("events", "events/{key}", "events"),
        parking_feed("lots", "lots/{key}", "lots"),
        parking_feed(
            "runs", "report/{key}", paging=report_polling, params={"dateFrom": "{day}"}
        ),
        parking_feed("files", "{key}", is_json=False),
    ]


def _payout_feeds() -> list[Feed]:
    report_params = {
        "report_type": PAYOUT_REPORT_TYPE,
        "parameters[columns][]": list(PAYOUT_COLUMNS),
        "parameters[interval_start]": "{start}",
        "parameters[interval_end]": "{end}",
    }
    return [
        _build_feed(
            "payout",
            "runs",
            "reporting/report_runs",
            paging=PolledReport("reporting/report_runs/{run}"),
            params=report_params,
            method="POST",
            params_in="form",
        ),
        _build_feed("payout", "files", "{key}", is_json=False),
    ]


def _visitor_feeds() -> list[Feed]:
    date_params = {"from": "{day:%Y%m%d}", "to": "{day:%Y%m%d}"}
    report_params = {
        "dateRanges": [{"startDate": "{day}", "endDate": "{day}"}],
        "dimensions": [{"name": WEB_DIMENSION}],
        "metrics": [{"name": name} for name in WEB_METRICS],
        "keepEmptyRows": True,
    }
    return [
        _build_feed(
            "wifi",
            "visitors",
            "venue/{key}/visitors",
            "data.visitors",
            params=date_params,
            daily=True,
        ),
        _build_feed(
            "web",
            "report",
            "properties/{key}:runReport",
            "rows",
            paging=ReportRows(),
            params=report_params,
            daily=True,
            method="POST",
            params_in="json",
        ),
    ]


FEEDS = {
    feed.source: feed
    for build_feeds in (
        _ticketing_feeds,
        _turnstile_feeds,
        _web_shop_feeds,
        _raffle_feeds,
        _concession_feeds,
        _mailing_list_feeds,
        _form_feeds,
        _dashboard_feeds,
        _stock_feeds,
        _fan_engagement_feeds,
        _social_media_feeds,
        _hiring_feeds,
        _advertising_feeds,
        _league_feeds,
        _parking_feeds,
        _payout_feeds,
        _visitor_feeds,
    )
    for feed in build_feeds()
}
