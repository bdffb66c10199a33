"""Back up, restore and reconcile data catalogs with Spark."""

from snapdiff.backup.catalog import backup_catalog, open_backup
from snapdiff.drift.catalog import compare_with_backup
from snapdiff.plans.full_restore import plan_full_restore
from snapdiff.plans.repairs import plan_repair
from snapdiff.plans.restore import plan_restore
from snapdiff.plans.teardown import plan_teardown
from snapdiff.settings import Settings
from snapdiff.sources.metastore import Metastore
from snapdiff.sources.stored import load

__version__ = "0.1.0"

__all__ = [
    "Metastore",
    "Settings",
    "backup_catalog",
    "compare_with_backup",
    "load",
    "open_backup",
    "plan_full_restore",
    "plan_repair",
    "plan_restore",
    "plan_teardown",
]
