"""Process requests that depend on each other through multiple keys.

An admission contends for a patient, a bed, an id and a doctor. If it is rejected on any of these keys, it must
not block other requests on the rest. The keys transitively link nearly all requests, so no partitioning
co-locates all conflicting requests. However, few requests actually depend on another's outcome:

``tracks``     derives the state each request sees from earlier requests, using windows per entity
``contests``   builds the conflict graph of requests whose outcomes can depend on each other
``turns``      decides the requests in one block of that graph sequentially, as a fold
``sweeps``     validates all outcomes against the derived state, and iterates where a conflict spans blocks
"""

__all__ = []
