"""Grants and row-level security policies, expressed as DataFrame filters and flags.

These control what a job outputs or accepts. They are not a security boundary against anyone who can
read the files or run code in the Spark session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import AccessDeniedError
from tablewarden.functions.logic import any_of, is_true
from tablewarden.schema.change_log import DELETE, INSERT, UPDATE
from tablewarden.sources.literals import create_literal_df

SELECT = "SELECT"
EXECUTE = "EXECUTE"
ALL_PRIVILEGES = (SELECT, INSERT, UPDATE, DELETE)
PUBLIC = "PUBLIC"

Names = str | Iterable[str]

_SEPARATOR = "\0"


@dataclass(frozen=True)
class Grants:
    """A set of (role, object, privilege) grants. Anything not granted is denied.

    Grants to ``PUBLIC`` apply to every role, including unknown ones. Names must match exactly.
    """

    held: frozenset[tuple[str, str, str]] = frozenset()

    def grant(self, privileges: Names, on: Names, to: Names) -> Grants:
        return Grants(self.held | _cartesian_product(to, on, privileges))

    def revoke(self, privileges: Names, on: Names, roles: Names) -> Grants:
        """Revoke privileges granted directly to the roles. Privileges inherited from ``PUBLIC`` still apply."""
        return Grants(self.held - _cartesian_product(roles, on, privileges))

    def allows(self, role: str, privilege: str, on: str) -> bool:
        return (role, on, privilege) in self.held or (
            PUBLIC,
            on,
            privilege,
        ) in self.held

    def require(self, role: str, privilege: str, on: str) -> None:
        if not self.allows(role, privilege, on):
            raise AccessDeniedError(f"role {role!r} lacks {privilege} on {on}")

    def permits(self, role: Column, privilege: Column, on: Column) -> Column:
        """Evaluate :meth:`allows` for each request row using a set lookup. The result is never null."""
        grant_keys = sorted(_SEPARATOR.join(grant) for grant in self.held)
        key_suffix = F.concat(F.lit(_SEPARATOR), on, F.lit(_SEPARATOR), privilege)
        return is_true(
            any_of(
                F.concat(grantee, key_suffix).isin(grant_keys)
                for grantee in (role, F.lit(PUBLIC))
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark, sorted(self.held), "role string, table_name string, privilege string"
        )


@dataclass(frozen=True)
class Session:
    """The requesting role and the session settings available to policies."""

    role: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def setting(self, name: str, *, required: bool = False) -> Column:
        """Return a setting as a literal. If unset, raise when ``required``, else return null, which matches nothing."""
        if required and name not in self.settings:
            raise AccessDeniedError(
                f"the session of {self.role!r} has no setting {name!r}"
            )
        return F.lit(self.settings.get(name)).cast("string")


RowPredicate = Callable[[Session], Column]


def allow_all_rows(_: Session) -> Column:
    return F.lit(True)


def no_row(_: Session) -> Column:
    return F.lit(False)


@dataclass(frozen=True)
class RowPolicy:
    """Predicates that define which rows of a table a role may read and write."""

    table: str
    role: str
    reads: RowPredicate = no_row
    writes: RowPredicate = no_row


@dataclass(frozen=True)
class AccessRules:
    """Grants combined with row-level policies.

    A table without policies is accessible to any role with the privilege. Otherwise a row must satisfy
    at least one of the role's policies, so a role without policies gets no rows. Unlike in a CHECK
    constraint, a null predicate rejects the row.
    """

    grants: Grants
    policies: tuple[RowPolicy, ...] = ()

    def readable(self, table_name: str, session: Session) -> Column:
        """Return a predicate that is true for rows the session may read, and false or null otherwise."""
        return self._tested(
            table_name,
            lambda policy: F.lit(policy.role == session.role) & policy.reads(session),
        )

    def writable(self, table_name: str, session: Session) -> Column:
        """Return a predicate that is true for rows the session may write."""
        allowed = self._tested(
            table_name,
            lambda policy: F.lit(policy.role == session.role) & policy.writes(session),
        )
        return is_true(allowed)

    def writable_by(self, table_name: str, writer: Column) -> Column:
        """Like :meth:`writable`, but for logged writes, where the role varies by row and settings are unknown."""
        allowed = self._tested(
            table_name,
            lambda policy: (writer == policy.role)
            & policy.writes(Session(policy.role)),
        )
        return is_true(allowed)

    def _tested(
        self, table_name: str, predicate: Callable[[RowPolicy], Column]
    ) -> Column:
        policies = [policy for policy in self.policies if policy.table == table_name]
        return any_of(map(predicate, policies)) if policies else F.lit(True)


def _cartesian_product(*parts: Names) -> frozenset[tuple[str, ...]]:
    return frozenset(
        product(*([part] if isinstance(part, str) else part for part in parts))
    )
