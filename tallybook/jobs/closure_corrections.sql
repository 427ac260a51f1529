FROM {contradicted_closes counted once}
