SELECT first_use.company_id, product, strftime(day, '%Y-%m-%d') AS activation_dt,
    contract_ref AS contract_id, business_name, company_name, cnpj,
    name AS country_name, initials AS country_initials
FROM first_use
LEFT JOIN company ON company.company_id = first_use.company_id
LEFT JOIN contracts ON id = company.contract_id
LEFT JOIN code_lists ON code_id = country_id AND kind = 'country'
