-- How many rows the deletes of companies, contacts and containers take from each table.
WITH gone_companies AS (
    SELECT company_id FROM companies
    SEMI JOIN (FROM master_changes WHERE op = 'delete' AND target = 'companies')
        USING (company_id)
),
gone_contacts AS (
    SELECT contact_id FROM contacts
    SEMI JOIN (FROM master_changes WHERE op = 'delete' AND target = 'contacts')
        USING (contact_id)
),
gone_containers AS (
    SELECT trash_can_id FROM trash_cans
    SEMI JOIN (FROM master_changes WHERE op = 'delete' AND target = 'trash_cans')
        USING (trash_can_id)
),
tenants AS (
    SELECT *, company_id IN (FROM gone_companies) AS goes FROM companies
),
links AS (
    SELECT link_type, company_id IN (FROM gone_companies)
        OR link_type = 'contact' AND contact_id IN (FROM gone_contacts) AS goes
    FROM company_links
),
counts (table_name, rows_before, rows_deleted) AS (
    SELECT 'companies', count(*), count(*) FILTER (goes) FROM tenants
    UNION ALL SELECT 'leaders_of_companies', count(leader), count(leader) FILTER (goes) FROM tenants
    UNION ALL SELECT 'lease_contract', count(lease), count(lease) FILTER (goes) FROM tenants
    UNION ALL SELECT 'workshops_companies', count(*), count(*) FILTER (goes)
    FROM links WHERE link_type = 'workshop'
    UNION ALL SELECT 'waste_companies', count(*), count(*) FILTER (goes)
    FROM links WHERE link_type = 'waste'
    UNION ALL SELECT 'contacts_companies', count(*), count(*) FILTER (goes)
    FROM links WHERE link_type = 'contact'
    UNION ALL SELECT 'contacts', count(*), count(*) FILTER (contact_id IN (FROM gone_contacts))
    FROM contacts
    UNION ALL
    SELECT 'trash_cans', count(*), count(*) FILTER (trash_can_id IN (FROM gone_containers))
    FROM trash_cans
    UNION ALL
    SELECT 'coming_out', count(*), count(*) FILTER (trash_can_id IN (FROM gone_containers))
    FROM coming_out
    UNION ALL SELECT 'trash_cans_companies', count(*), count(*) FILTER (
        trash_can_id IN (FROM gone_containers) OR company_id IN (FROM gone_companies)
    ) FROM trash_cans_companies
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
