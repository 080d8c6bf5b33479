-- Every weight and bias of every layer; a bias is input 0.
SELECT
    network, layer, unit::INTEGER AS unit, input_no::INTEGER AS input_no, activation, slope,
    if(input_no = 0, bias[unit], weights[(unit - 1) * n_in + input_no]) AS value
FROM network_layers, range(1, n_out + 1) AS units(unit), range(n_in + 1) AS inputs(input_no)
WHERE input_no > 0 OR bias IS NOT NULL
