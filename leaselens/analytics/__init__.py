"""Reports over the registry and the lease history.

Throughout this package, ``leases`` is the output of ``operators.leases.accepted_leases`` or an archive of it.
"""
