"""codetrail: analytics over code history on Spark.

Code history arrives as six tables (repositories, refs, commits, tree_entries,
blobs, nodes).  The library navigates that history (main branch, HEAD, latest
or full commits, files at a commit), tags file contents (licenses, database
mentions, build systems), selects syntax-tree nodes by typed child/descendant
steps, and answers named questions about languages, activity, contributors,
licenses, databases and code structure.  Every query is a function that
returns a lazy DataFrame; nothing is collected to the driver.
"""

from codetrail.session import create_session, shared_dir
from codetrail.sources.history import History

__all__ = ["History", "create_session", "shared_dir"]
