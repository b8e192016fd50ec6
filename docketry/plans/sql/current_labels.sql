-- Each hearing's rule, label and evidence under the rule in force.
SELECT *, $as_of AS as_of FROM {{variant_labels}} WHERE variante = 'vigente'
