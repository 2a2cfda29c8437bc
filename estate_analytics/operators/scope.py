"""Who may read what: principals, tenant scoping and the two read policies.

A principal is ``(user_id, role, company_id)``. Scoping filters rows for a
trusted job; it does not protect files from someone who can read them.

Two policies exist because the legacy access rules are uneven:

* ``strict`` (default) confines admins to their company and customers to
  their own contracts and the units they actively own;
* ``as_coded`` reproduces the legacy rules, under which units, payments,
  reports and (for admins without a company) files were readable by all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPER_ADMIN, ADMIN, CUSTOMER = "super_admin", "admin", "customer"
STRICT, AS_CODED = "strict", "as_coded"


@dataclass(frozen=True)
class Principal:
    role: str
    company_id: str | None = None
    user_id: str | None = None

    @property
    def is_super_admin(self) -> bool:
        return self.role == SUPER_ADMIN

    @property
    def is_admin(self) -> bool:
        return self.role == ADMIN

    @property
    def is_customer(self) -> bool:
        return self.role == CUSTOMER


#: The principal used when a job is run for the whole group.
GROUP = Principal(SUPER_ADMIN)


def check_policy(policy: str) -> None:
    if policy not in (STRICT, AS_CODED):
        raise ValueError(f"unknown policy {policy!r}")


def nothing(df: DataFrame) -> DataFrame:
    """No rows, same schema; Spark plans this as an empty relation."""
    return df.where(F.lit(False))


def tenant_condition(who: Principal, company_col: Column | str = "company_id") -> Column | None:
    """Row condition for tenant-scoped tables (projects, clusters, contracts, dashboards).

    ``None`` means "all rows" (super admin). An admin sees their company's rows;
    an admin without a company, and everyone else, sees none. The comparison is
    a plain equality, so a null company never matches.
    """
    c = F.col(company_col) if isinstance(company_col, str) else company_col
    if who.is_super_admin:
        return None
    if who.is_admin and who.company_id is not None:
        return c == F.lit(who.company_id)
    return F.lit(False)


def scope_tenant(df: DataFrame, who: Principal, company_col: str = "company_id") -> DataFrame:
    cond = tenant_condition(who, company_col)
    return df if cond is None else df.where(cond)


def scope_directory(users: DataFrame, who: Principal) -> DataFrame:
    """Users a principal may list: all for a super admin; for an admin every
    customer plus the users of their own company; nobody for others."""
    if who.is_super_admin:
        return users
    if who.is_admin:
        cond = F.col("role") == F.lit(CUSTOMER)
        if who.company_id is not None:
            cond = cond | (F.col("company_id") == F.lit(who.company_id))
        return users.where(F.coalesce(cond, F.lit(False)))
    return nothing(users)


def scope_contracts(df: DataFrame, who: Principal, company_col: str = "company_id",
                    owner_col: str = "user_id") -> DataFrame:
    """Contracts: super admin all, admin their company's, customer their own."""
    if who.is_customer:
        if who.user_id is None:
            return nothing(df)
        return df.where(F.col(owner_col) == F.lit(who.user_id))
    return scope_tenant(df, who, company_col)
