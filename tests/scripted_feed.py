"""A scripted transport for the paged feed source; the responses are made up for the tests.

``SCRIPT`` maps a page number to the statuses its successive attempts return.  Attempt counts
are kept per page in a file under ``COUNTS`` so they survive the separate worker processes.
"""

import json
import os
import tempfile

COUNTS = tempfile.mkdtemp(prefix="feed-counts-")
SCRIPT = {}


def _attempt(key):
    path = os.path.join(COUNTS, key)
    n = int(open(path).read()) if os.path.exists(path) else 0
    with open(path, "w") as f:
        f.write(str(n + 1))
    return n


def transport(url, params, headers):
    page = params["page"]
    script = json.loads(params["script"])[str(page)]
    n = _attempt(f"{params['run']}-{page}")
    status = script[min(n, len(script) - 1)]
    if status == "conn":
        raise ConnectionError("refused")
    if status != 200:
        return status, {"Retry-After": "0"} if status == 429 else {}, '{"status_message":"busy"}'
    results = [{"id": page * 10 + i, "title": f"t{i}", "z": 1, "a": 2} for i in range(2)]
    return 200, {}, json.dumps({"page": page, "results": results})
