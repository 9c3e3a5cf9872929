"""Schemas for the university's tables: column names, types and defaults."""

from __future__ import annotations

from pyspark.sql.types import CharType, DecimalType, VarcharType

from tallyhouse.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    SMALLINT,
    TEXT,
    TIME,
    TIMESTAMP,
    TIMESTAMPTZ,
    Field,
    Table,
    Unique,
)


def _define_serial_table(name: str, key_column: str, *fields: Field) -> Table:
    return Table(
        name,
        [Field(key_column, BIGINT), *fields],
        primary_key=[key_column],
        serial=True,
    )


STUDENTS = _define_serial_table(
    "students",
    "student_id",
    Field("first_name", VarcharType(50)),
    Field("middle_name", VarcharType(30)),
    Field("last_name", VarcharType(50)),
    Field("email", VarcharType(100)),
    Field("phone", VarcharType(20)),
    Field("date_of_birth", DATE),
    Field("enrollment_date", DATE),
    Field("gpa", DecimalType(4, 2), default="0"),
    Field("student_status", VarcharType(20), default="'ACTIVE'"),
    Field("is_active", BOOLEAN),
    Field("graduation_year", SMALLINT),
    Field("advisor_id", BIGINT),
)

PROFESSORS = _define_serial_table(
    "professors",
    "professor_id",
    Field("first_name", VarcharType(50)),
    Field("last_name", VarcharType(50)),
    Field("email", VarcharType(100)),
    Field("office_number", VarcharType(20)),
    Field("hire_date", DATE),
    Field("salary", DecimalType(14, 2)),
    Field("is_tenured", BOOLEAN, default="false"),
    Field("years_experience", SMALLINT),
    Field("department_code", CharType(5)),
    Field("research_area", TEXT),
    Field("last_promotion_date", DATE),
    Field("department_id", BIGINT),
)

COURSES = _define_serial_table(
    "courses",
    "course_id",
    Field("course_code", VarcharType(10)),
    Field("course_title", VarcharType(100)),
    Field("description", TEXT),
    Field("credits", SMALLINT, default="3"),
    Field("max_enrollment", INT),
    Field("course_fee", DecimalType(10, 2)),
    Field("is_online", BOOLEAN),
    Field("created_at", TIMESTAMP),
    Field("prerequisite_course_id", BIGINT),
    Field("difficulty_level", SMALLINT),
    Field("lab_required", BOOLEAN, default="false"),
    Field("department_id", BIGINT),
)

CLASS_SCHEDULE = _define_serial_table(
    "class_schedule",
    "schedule_id",
    Field("course_id", BIGINT),
    Field("professor_id", BIGINT),
    Field("classroom", VarcharType(30)),
    Field("class_date", DATE),
    Field("start_time", TIME),
    Field("end_time", TIME),
    Field("session_type", VarcharType(15)),
    Field("room_capacity", INT),
    Field("equipment_needed", TEXT),
)

STUDENT_RECORDS = _define_serial_table(
    "student_records",
    "record_id",
    Field("student_id", BIGINT),
    Field("course_id", BIGINT),
    Field("semester", VarcharType(20)),
    Field("year", INT),
    Field("grade", VarcharType(5)),
    Field("attendance_percentage", DecimalType(4, 1)),
    Field("submission_timestamp", TIMESTAMPTZ),
    Field("extra_credit_points", DecimalType(4, 1), default="0"),
    Field("final_exam_date", DATE),
)

ACADEMIC_DEPARTMENTS = _define_serial_table(
    "academic_departments",
    "department_id",
    Field("department_name", VarcharType(100)),
    Field("department_code", CharType(5)),
    Field("building", VarcharType(50)),
    Field("phone", VarcharType(15)),
    Field("budget", DecimalType(14, 2)),
    Field("established_year", INT),
)

GRADE_SCALE = _define_serial_table(
    "grade_scale",
    "grade_id",
    Field("letter_grade", CharType(2)),
    Field("min_percentage", DecimalType(4, 1)),
    Field("max_percentage", DecimalType(4, 1)),
    Field("gpa_points", DecimalType(4, 2)),
    Field("description", TEXT),
)

SEMESTER_CALENDAR = _define_serial_table(
    "semester_calendar",
    "semester_id",
    Field("semester_name", VarcharType(20)),
    Field("academic_year", INT),
    Field("start_date", DATE),
    Field("end_date", DATE),
    Field("registration_deadline", TIMESTAMPTZ),
    Field("is_current", BOOLEAN),
)

UNIQUE_ENROLLMENT = Unique("one_enrollment", ["student_id", "course_code", "semester"])

ENROLLMENTS = Table(
    "course_enrollments",
    [
        Field("enrollment_id", BIGINT),
        Field("student_id", BIGINT),
        Field("course_code", TEXT),
        Field("semester", TEXT),
    ],
    unique=[UNIQUE_ENROLLMENT],
)

CAMPUS_TABLES = (
    STUDENTS,
    PROFESSORS,
    COURSES,
    CLASS_SCHEDULE,
    STUDENT_RECORDS,
    ACADEMIC_DEPARTMENTS,
    GRADE_SCALE,
    SEMESTER_CALENDAR,
    ENROLLMENTS,
)
