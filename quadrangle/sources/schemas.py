"""Declared schemas of the campus tables.

Two sets: ``RAW`` is what the records system hands to the load jobs (ids as
text, scores as doubles, passwords included); ``STORED`` is what the loaded
campus tables hold (course ids decimal(7,2), GPA decimal(3,2), scores
decimal(5,2), clock times integer seconds). Nothing is ever inferred.
"""

from __future__ import annotations

COURSE_ID = "decimal(7,2)"

RAW = {
    "rooms": "room_id bigint, building_name string, capacity int",
    "attendance_feed": (f"student_id string, course_id {COURSE_ID}, date date, status string, "
                        "arrived_on date"),
    "asset_uses": "asset_id bigint, owner_id string, out_time timestamp, in_time timestamp",
    "book_returns": "borrower_id string, book_id bigint, borrow_date date, return_date date",
    "users": ("netid string, password string, first_name string, last_name string, "
              "email string, address_id bigint, phone string, dob date, category string"),
    "students": ("id bigint, netid string, gpa double, degree string, major_id bigint, "
                 "minor_id bigint, current_year int, completion_year int, credit_hours int"),
    "appointments": ("id bigint, netid string, role string, degree string, "
                     "department_id bigint, level_num bigint, office int"),
    "departments": "id bigint, name string, school string, head_id bigint",
    "levels": "level bigint, designation string, salary int",
    "credit_fees": "credits int, fee int",
    "courses": (f"course_id {COURSE_ID}, name string, faculty_id string, term string, "
                f"modality string, credits int, room_id bigint, prerequisite_id {COURSE_ID}"),
    "enrollments": f"student_id string, course_id {COURSE_ID}, score double",
    "attendance": f"student_id string, course_id {COURSE_ID}, date date, status string",
    "loans": "borrower_id string, book_id bigint, borrow_date date, due_date date",
    "departures": "route bigint, start_secs int",
    "stops": "stop_name string, offset_secs int, route bigint",
}

# Loaded campus tables, in an order where every parent precedes its children.
STORED = {
    "addresses": ("address_id bigint, address_1 string, address_2 string, county string, "
                  "city string, state string, country string, postal_code int"),
    "departments": "id bigint, name string, school string, head_id bigint",
    "levels": "level bigint, designation string, salary int",
    "rooms": "room_id bigint, building_name string, capacity int",
    "books": "book_id bigint, title string, author string, section string, cost int",
    "credit_fees": "credits int, fee int",
    "users": ("netid string, first_name string, last_name string, email string, "
              "address_id bigint, phone string, dob date, category string"),
    "concentrations": "id bigint, name string, department_id bigint, school string",
    "students": ("id bigint, netid string, gpa decimal(3,2), degree string, major_id bigint, "
                 "minor_id bigint, current_year int, completion_year int, credit_hours int"),
    "appointments": ("id bigint, netid string, role string, degree string, "
                     "department_id bigint, level_num bigint, office int"),
    "courses": (f"course_id {COURSE_ID}, name string, faculty_id string, term string, "
                f"modality string, credits int, room_id bigint, prerequisite_id {COURSE_ID}"),
    "enrollments": f"student_id string, course_id {COURSE_ID}, score decimal(5,2)",
    "advisors": "student_id string, faculty_id string",
    "parking": "vehicle_num string, owner_id string",
    "publications": "orcid bigint, author_id string, discipline string, journal string",
    "loans": "borrower_id string, book_id bigint, borrow_date date, due_date date",
    "attendance": f"student_id string, course_id {COURSE_ID}, date date, status string",
    "assets": ("asset_id bigint, asset_group bigint, asset string, cost int, "
               "manufacturer string, vendor string"),
    "asset_uses": "asset_id bigint, owner_id string, out_time timestamp, in_time timestamp",
    "departures": "route bigint, start_secs int",
    "stops": "stop_name string, offset_secs int, route bigint",
}

# Large tables that are joined on one column, stored in buckets by its hash so that the join
# needs no shuffle.
BUCKETED = {"enrollments": "student_id", "attendance": "student_id"}

# Declared links, child table and column to parent table and column.
FOREIGN_KEYS = [
    ("students", "netid", "users", "netid"),
    ("appointments", "netid", "users", "netid"),
    ("appointments", "department_id", "departments", "id"),
    ("appointments", "level_num", "levels", "level"),
    ("courses", "faculty_id", "appointments", "netid"),
    ("enrollments", "student_id", "students", "netid"),
    ("enrollments", "course_id", "courses", "course_id"),
    ("attendance", "student_id", "students", "netid"),
    ("attendance", "course_id", "courses", "course_id"),
    ("loans", "borrower_id", "users", "netid"),
]

# Columns of the raw tables that name a person, beside users.netid.
PERSON_REFERENCES = [
    ("students", "netid"),
    ("appointments", "netid"),
    ("courses", "faculty_id"),
    ("enrollments", "student_id"),
    ("attendance", "student_id"),
    ("loans", "borrower_id"),
    ("book_returns", "borrower_id"),
    ("asset_uses", "owner_id"),
]

# Declared single-column primary keys of the raw tables.
PRIMARY_KEYS = {
    "users": "netid",
    "students": "id",
    "appointments": "id",
    "departments": "id",
    "levels": "level",
    "courses": "course_id",
}

# Parents of every stored table, for drop order (children first).
PARENTS = {
    "users": ["addresses"],
    "concentrations": ["departments"],
    "students": ["users", "concentrations"],
    "appointments": ["users", "departments", "levels"],
    "courses": ["appointments", "rooms"],
    "enrollments": ["students", "courses"],
    "advisors": ["students", "appointments"],
    "parking": ["users"],
    "publications": ["users"],
    "loans": ["users", "books"],
    "attendance": ["students", "courses"],
}


def drop_order() -> list[str]:
    """Stored tables ordered so that every child comes before its parents."""
    done: list[str] = []

    def visit(name: str) -> None:
        if name in done:
            return
        for child, parents in PARENTS.items():
            if name in parents:
                visit(child)
        done.append(name)

    for name in STORED:
        visit(name)
    return done
