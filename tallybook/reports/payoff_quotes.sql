FROM {settlement_amounts counted once}
