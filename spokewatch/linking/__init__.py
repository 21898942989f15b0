"""Entity resolution and record linkage for bike makes and theft reports."""
