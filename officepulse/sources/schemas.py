"""Declared schemas for all source tables. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = LongType()
FLAG = BooleanType()
DAY, TIME = DateType(), TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Maps each core chat column to its header in the chat platform's export files.
CHAT_CORE_HEADERS = {
    "start_utc": "Start (UTC)",
    "visitor_id": "Visitor ID",
    "visitor_name": "Visitor Name",
    "mcs": "MCS",
    "skill": "Skill",
    "engagement_id": "Engagement ID",
    "agent_name": "Agent Name",
    "agent_login_name": "Agent Login Name",
    "agent_full_name": "Agent Full Name",
    "agent_group": "Agent Group",
    "chat_start_reason": "Chat Start Reason",
    "chat_end_reason": "Chat End Reason",
    "chat_requested_time_utc": "Chat Requested Time (UTC)",
    "length_seconds": "Length (seconds)",
    "campaign": "Campaign",
    "target_audience": "Target Audience",
    "engagement_name": "Engagement Name",
    "country": "Country",
    "state": "State",
    "city": "City",
    "isp": "ISP",
    "organization": "Organization",
    "ip_address": "IP Address",
    "device": "Device",
    "browser": "Browser",
    "operating_system": "Operating System",
    "chat_start_page": "Chat Start Page",
    "chat_start_url": "Chat Start URL",
    "pre_chat_survey_exists": "Pre-Chat Survey Exists",
    "post_chat_survey_exists": "Post-Chat Survey Exists",
}

CHAT_CORE_TYPES = {
    **dict.fromkeys(CHAT_CORE_HEADERS, TEXT),
    "start_utc": TIME,
    "mcs": NUMBER,
    "chat_requested_time_utc": TIME,
    "length_seconds": NUMBER,
}

SCHEMAS = {
    "offices": columns(
        office_id=NUMBER,
        group_name=TEXT,
        lca=TEXT,
        member_number=TEXT,
        service_group=TEXT,
    ),
    "office_history": columns(
        seq=NUMBER,
        old_membership_number=TEXT,
        old_lca_name=TEXT,
        old_ops_group=TEXT,
        start_date=TIME,
        end_date=TIME,
    ),
    "call_origins": columns(
        origin_id=NUMBER, source_list=TEXT, member_name=TEXT, lca=TEXT
    ),
    "report_rules": columns(
        rule_id=NUMBER, kind=TEXT, match_text=TEXT, result_text=TEXT
    ),
    "phone_daily": columns(
        answered_date=DAY,
        member_number=TEXT,
        answered_member=TEXT,
        lca=TEXT,
        ops_group=TEXT,
        outbound_any=FLAG,
        within_office_hours=FLAG,
        duration_greater_than_31=FLAG,
        number_of_calls=NUMBER,
        loaded_at=TIME,
    ),
    "chat_daily": columns(
        chat_date=DAY,
        lca=TEXT,
        source_view=TEXT,
        chats=NUMBER,
        post_chat_surveys=NUMBER,
        csat_very_good=NUMBER,
        csat_fairly_good=NUMBER,
        csat_neither_good_nor_poor=NUMBER,
        csat_fairly_poor=NUMBER,
        csat_very_poor=NUMBER,
        csat_satisfied=NUMBER,
        loaded_at=TIME,
    ),
    "tasks": columns(
        id=NUMBER,
        task_list_id=NUMBER,
        user_id=NUMBER,
        created_at=TIME,
        closed_at=TIME,
        task_status=TEXT,
        priority=TEXT,
        loaded_at=TIME,
    ),
    "task_lists": columns(id=NUMBER, title=TEXT),
    "staff_users": columns(id=NUMBER, location_id=NUMBER),
    "locations": columns(
        id=NUMBER, name=TEXT, office_group_id=NUMBER, member_number=TEXT
    ),
    "chat_records": columns(
        pk_id=NUMBER,
        **CHAT_CORE_TYPES,
        transcript=TEXT,
        answers=ArrayType(columns(question=TEXT, answer=TEXT)),
        loaded_at=TIME,
    ),
    "landing_files": columns(file_path=TEXT, modified_at=TIME, file_text=TEXT),
}
