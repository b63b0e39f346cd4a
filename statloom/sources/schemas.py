"""Expected schemas of the input tables, independent of file format.

`region_metrics` is not listed because it gains a column every month: it has row_id, metric, region_id, region_name,
city, state_code, metro, county_name and size_rank, followed by one double column per month, such as m2011_10.

`row_id` is a row's unique position in its export; rows with higher values were delivered later.
"""

_COMPANY_FIELDS = """
    row_id bigint, company_permalink string, company_name string, company_category_code string,
    company_country_code string, company_state_code string, company_region string, company_city string
"""

SCHEMAS = {
    "mortgage_rates": "row_id bigint, rate_date date, rate_pct double",
    "county_taxes": """
        row_id bigint, sheet string, line_no int, county_fip string, county_name string, avg_home_val string,
        avg_re_tax string, county_avg string, hi_lo_ratio string, lowest_tract string, highest_tract string
    """,
    "state_insurance": "state_code string, monthly_insurance double",
    "companies": f"""
        {_COMPANY_FIELDS}, status string, funding_rounds int, funding_total_usd string,
        founded_at string, first_funding_at string, last_funding_at string, last_milestone_at string
    """,
    "acquisitions": f"{_COMPANY_FIELDS}, acquirer_name string, acquired_at string, price_amount bigint",
    "rounds": "row_id bigint, company_name string, funding_round_type string, funded_at date, raised_amount_usd bigint",
    "investments": """
        row_id bigint, company_name string, investor_name string, investor_region string, funded_at date,
        raised_amount_usd bigint
    """,
    "app_users": """
        object_id bigint, creation_time timestamp_ntz, full_name string, creation_source string,
        last_session_creation_time bigint, opted_in_to_mailing_list int, enabled_for_marketing_drip int,
        org_id bigint, invited_by_user_id bigint
    """,
    "logins": "user_id bigint, time_stamp timestamp_ntz",
    "riders": """
        rider_id bigint, city string, phone string, signup_date date, last_trip_date date, avg_dist double,
        avg_rating_by_driver double, avg_rating_of_driver double, surge_pct double, avg_surge double,
        trips_in_first_30_days int, weekday_pct double, premium_user boolean
    """,
    "json_files": "file_id bigint, feed string, subject string, saved_at timestamp_ntz, body string",
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
