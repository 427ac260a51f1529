"""Audit checks that reconcile the mart against the servicing system and the mart's own assumptions."""
