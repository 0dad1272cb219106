"""Plain Python reference implementations of every job. Only lists of field names are imported from the library."""

from tests.brute_force.areas import AreaJobs
from tests.brute_force.edits import EditJobs
from tests.brute_force.layers import LayerJobs
from tests.brute_force.replies import ReplyJobs
from tests.brute_force.sites import SiteJobs


class BruteForce(ReplyJobs, SiteJobs, EditJobs, AreaJobs, LayerJobs):
    """Test oracle. Each job has a method of the same name that returns its expected rows for a data directory."""
